WITH points AS (
    SELECT detector, data_split, tp, fp, threshold, n_fraud, n_legit
    FROM score_thresholds
    WINDOW downwards AS (PARTITION BY detector, data_split ORDER BY threshold DESC)
    QUALIFY row_number() OVER downwards = 1
         OR lead(fraud) OVER downwards IS DISTINCT FROM fraud
         OR lead(legit) OVER downwards IS DISTINCT FROM legit
    UNION ALL
    SELECT DISTINCT detector, data_split, 0, 0, NULL, n_fraud, n_legit FROM score_thresholds
)
SELECT detector, data_split, tp, fp, threshold, tp / nullif(n_fraud, 0) AS tpr,
       fp / nullif(n_legit, 0) AS fpr
FROM points
