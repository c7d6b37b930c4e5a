SELECT column_name, count(value) AS n, count(*) - count(value) AS n_missing, avg(value) AS mean,
       stddev_samp(value) AS std, min(value) AS min_value, max(value) AS max_value
FROM log_values
GROUP BY column_name
