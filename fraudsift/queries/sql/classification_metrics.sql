SELECT detector, data_split,
       count(*) FILTER (prediction = 1 AND is_fraud = 1) AS tp,
       count(*) FILTER (prediction = 1 AND is_fraud = 0) AS fp,
       count(*) FILTER (prediction = 0 AND is_fraud = 1) AS fn,
       count(*) FILTER (prediction = 0 AND is_fraud = 0) AS tn,
       tp / greatest(tp + fp, 1) AS fraud_precision, tp / greatest(tp + fn, 1) AS fraud_recall,
       (tp + tn) / count(*) AS accuracy
FROM detector_scores
WHERE is_fraud IN (0, 1) AND prediction IN (0, 1)
GROUP BY detector, data_split
