WITH counts AS (
    SELECT detector, data_split, count(*) AS n, count(*) FILTER (is_fraud = 1) AS fraud,
           count(*) FILTER (prediction = 1 AND is_fraud = 1) AS tp,
           count(*) FILTER (prediction = 1) AS alerted,
           count(*) FILTER (prediction IN (0, 1) AND is_fraud = 1) AS judged_fraud
    FROM detector_scores
    WHERE is_fraud IN (0, 1) AND data_split IN ('test', 'train')
    GROUP BY ALL
), areas AS (
    SELECT detector, data_split,
           sum(fraud * (n_legit - fp + legit / 2) / nullif(n_fraud * n_legit, 0)) AS auc
    FROM score_thresholds
    GROUP BY ALL
), metrics AS (
    SELECT detector, data_split, unnest(['Recall', 'Precision', 'Roc']) AS metric,
           unnest([least(fraud, 1), fraud / n, 0.5]::DOUBLE[]) AS baseline,
           unnest([tp / greatest(judged_fraud, 1), tp / greatest(alerted, 1), auc]) AS value
    FROM counts LEFT JOIN areas USING (detector, data_split)
)
SELECT detector, metric,
       coalesce(max(baseline) FILTER (data_split = 'test'), IF(metric = 'Roc', 0.5, 0))
           AS baseline_value,
       coalesce(max(value) FILTER (data_split = 'test'), IF(metric = 'Roc', NULL, 0)) AS test_value,
       coalesce(max(value) FILTER (data_split = 'train'), IF(metric = 'Roc', NULL, 0))
           AS train_value
FROM metrics
GROUP BY detector, metric
