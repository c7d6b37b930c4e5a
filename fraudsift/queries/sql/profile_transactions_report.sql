SELECT * EXCLUDE (millionths), n_fraud / nullif(n_fraud + n_legit, 0) AS fraud_share,
       n_fraud / nullif(n_legit, 0) AS fraud_to_legit,
       printf('%d.%04d%%', millionths // 10000, millionths % 10000) AS fraud_to_legit_text
FROM (
    SELECT count(*) AS n_rows, 11 AS n_columns,
           avg(amount) FILTER (isfinite(amount)) AS mean_amount,
           count(*) FILTER (isfinite(amount) AND amount < 1000000) AS n_below_million,
           count(*) FILTER (is_fraud = 1) AS n_fraud, count(*) FILTER (is_fraud = 0) AS n_legit,
           count(*) FILTER (is_flagged_fraud = 1) AS n_flagged,
           count(*) FILTER (is_flagged_fraud = 0) AS n_unflagged,
           (2000000 * n_fraud + n_legit) // nullif(2 * n_legit, 0) AS millionths
    FROM transaction_log
)
