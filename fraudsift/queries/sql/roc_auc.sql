-- By the rank sum of the fraud rows, with tied rows sharing their mean rank.
SELECT detector, data_split, count(*) FILTER (is_fraud = 1) AS n_fraud,
       count(*) FILTER (is_fraud = 0) AS n_legit,
       (sum(mean_rank * is_fraud) - n_fraud * (n_fraud + 1) / 2) / nullif(n_fraud * n_legit, 0)
           AS auc
FROM (
    SELECT *, rank() OVER (PARTITION BY detector, data_split ORDER BY score)
              + (count(*) OVER (PARTITION BY detector, data_split, score) - 1) / 2 AS mean_rank
    FROM detector_scores
    WHERE is_fraud IN (0, 1) AND isfinite(score)
)
GROUP BY detector, data_split
