SELECT detector, data_split, tp, fp, threshold, tp / (tp + fp) AS fraud_precision,
       tp / nullif(n_fraud, 0) AS fraud_recall
FROM score_thresholds
QUALIFY threshold >= min(threshold) FILTER (fraud > 0) OVER (PARTITION BY detector, data_split)
UNION ALL
SELECT DISTINCT detector, data_split, 0, 0, NULL, 1, 0 FROM score_thresholds WHERE n_fraud > 0
