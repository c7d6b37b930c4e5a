WITH points AS (
    SELECT detector, data_split, threshold, tp, fp, n_fraud, n_legit FROM score_thresholds
    UNION ALL
    SELECT DISTINCT detector, data_split, NULL, 0, 0, n_fraud, n_legit FROM score_thresholds
)
SELECT DISTINCT ON (detector, data_split, max_fpr)
       detector, data_split, max_fpr, threshold, tp, fp, tp / nullif(n_fraud, 0) AS tpr,
       fp / nullif(n_legit, 0) AS fpr
FROM (SELECT *, unnest([0.001, 0.01, 0.05, 0.1]::DOUBLE[]) AS max_fpr FROM points)
WHERE fpr <= max_fpr OR n_legit = 0
ORDER BY tp DESC, fp
