SELECT name_dest, count(*) AS n_rows, count(*) FILTER (is_fraud = 1) AS n_fraud,
       count(*) FILTER (is_fraud = 0) AS n_legit,
       n_fraud / nullif(n_fraud + n_legit, 0) AS fraud_share, avg(value) AS mean_amount,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max_amount
FROM (SELECT *, CASE WHEN isfinite(amount) THEN amount END AS value FROM transaction_log)
WHERE name_dest IS NOT NULL
GROUP BY name_dest
