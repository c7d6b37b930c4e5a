WITH model AS (
    SELECT is_fraud AS class, feature, count(*) AS n,
           (count(*) FILTER (value > 0) + 1) / (count(*) + 2) AS p_on
    FROM case_values
    WHERE data_split = 'train'
    GROUP BY ALL
)
SELECT data_split, case_id, is_fraud,
       sum((2 * class - 1) * (ln(n) / 9 + ln(CASE WHEN value > 0 THEN p_on ELSE 1 - p_on END)))
           AS log_odds,
       (log_odds > 0)::INTEGER AS prediction
FROM case_values JOIN model USING (feature)
GROUP BY data_split, case_id, is_fraud
