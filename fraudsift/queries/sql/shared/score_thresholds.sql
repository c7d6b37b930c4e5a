-- Per detector, split and distinct score: the rows at it, and those at or above it.
SELECT *, (sum(fraud) OVER downwards)::BIGINT AS tp, (sum(legit) OVER downwards)::BIGINT AS fp,
       (sum(fraud) OVER whole)::BIGINT AS n_fraud, (sum(legit) OVER whole)::BIGINT AS n_legit
FROM (
    SELECT detector, data_split, score AS threshold,
           count(*) FILTER (is_fraud = 1) AS fraud, count(*) FILTER (is_fraud = 0) AS legit
    FROM detector_scores
    WHERE is_fraud IN (0, 1) AND isfinite(score)
    GROUP BY ALL
)
WINDOW whole AS (PARTITION BY detector, data_split),
       downwards AS (PARTITION BY detector, data_split ORDER BY threshold DESC)
