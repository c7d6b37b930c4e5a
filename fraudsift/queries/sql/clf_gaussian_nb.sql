WITH train AS (
    SELECT * FROM case_values WHERE data_split = 'train'
), model AS (
    SELECT is_fraud AS class, feature, count(*) AS n, avg(value) AS mean,
           var_pop(value) + 1e-9 * (
               SELECT max(spread) FROM (SELECT var_pop(value) AS spread FROM train GROUP BY feature)
           ) AS smoothed
    FROM train
    GROUP BY is_fraud, feature
)
SELECT data_split, case_id, is_fraud,
       sum((2 * class - 1) * (ln(n) / 9 - ln(smoothed) / 2 - pow(value - mean, 2) / (2 * smoothed)))
           AS log_odds,
       (log_odds > 0)::INTEGER AS prediction
FROM case_values JOIN model USING (feature)
GROUP BY data_split, case_id, is_fraud
