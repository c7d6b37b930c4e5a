WITH train AS (SELECT * FROM case_values WHERE data_split = 'train')
SELECT is_fraud, feature, count(*) AS n,
       count(*) / (SELECT count(DISTINCT case_id) FROM train) AS class_prior, avg(value) AS mean,
       var_pop(value) + 1e-9 * (
           SELECT max(spread) FROM (SELECT var_pop(value) AS spread FROM train GROUP BY feature)
       ) AS smoothed_variance
FROM train
GROUP BY is_fraud, feature
