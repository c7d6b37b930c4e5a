SELECT step, count(*) AS n_rows, count(*) FILTER (is_fraud = 1) AS n_fraud,
       count(*) FILTER (is_fraud = 0) AS n_legit,
       count(*) FILTER (is_flagged_fraud = 1) AS n_flagged,
       count(*) FILTER (is_flagged_fraud = 0) AS n_unflagged,
       n_fraud / nullif(n_fraud + n_legit, 0) AS fraud_share,
       n_flagged / nullif(n_flagged + n_unflagged, 0) AS flagged_share
FROM transaction_log
WHERE step IS NOT NULL
GROUP BY step
