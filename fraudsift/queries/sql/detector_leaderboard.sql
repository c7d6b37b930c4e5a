WITH trials AS (
    SELECT detector, trial, data_split, avg((prediction = is_fraud)::INTEGER) AS accuracy
    FROM detector_scores
    WHERE data_split IN ('train', 'test') AND is_fraud IN (0, 1) AND prediction IN (0, 1)
    GROUP BY ALL
), means AS (
    SELECT detector, count(*) FILTER (data_split = 'test') AS n_test_trials,
           avg(accuracy) FILTER (data_split = 'train') AS train_accuracy_mean,
           avg(accuracy) FILTER (data_split = 'test') AS test_accuracy_mean
    FROM trials
    GROUP BY detector
)
SELECT *,
       (row_number() OVER (ORDER BY round(test_accuracy_mean, 9) DESC NULLS LAST, detector))
           ::INTEGER AS place,
       place = 1 AND test_accuracy_mean IS NOT NULL AS is_best
FROM means
