SELECT unnest([0, 1]) AS is_fraud, n_rows
FROM (SELECT count(*) AS n_rows FROM usable_log WHERE is_fraud = 1)
WHERE n_rows > 0
