-- The mean, over the fraud rows, of the fraud share among the rows that rank at least as high.
WITH labelled AS (
    SELECT detector, data_split, is_fraud, CASE WHEN isfinite(score) THEN score END AS score,
           CASE WHEN prediction IN (0, 1) THEN prediction END AS prediction
    FROM detector_scores
    WHERE is_fraud IN (0, 1)
), ranked AS (
    SELECT *,
           avg(is_fraud) OVER (own ORDER BY score DESC NULLS LAST) AS by_score,
           avg(is_fraud) OVER (own ORDER BY prediction DESC NULLS LAST) AS by_prediction
    FROM labelled
    WINDOW own AS (PARTITION BY detector, data_split)
)
SELECT detector, data_split,
       avg(by_score) FILTER (is_fraud = 1 AND score IS NOT NULL) AS ap_score,
       avg(by_prediction) FILTER (is_fraud = 1 AND prediction IS NOT NULL) AS ap_prediction
FROM ranked
GROUP BY ALL
