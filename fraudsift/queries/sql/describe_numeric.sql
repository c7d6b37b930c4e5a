SELECT column_name, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min_value, quantile_cont(value, 0.25) AS p25,
       quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75, max(value) AS max_value
FROM (
    SELECT unnest(['step', 'amount', 'old_balance_orig', 'new_balance_orig', 'old_balance_dest',
                   'new_balance_dest', 'is_fraud', 'is_flagged_fraud']) AS column_name
) LEFT JOIN log_values USING (column_name)
GROUP BY column_name
