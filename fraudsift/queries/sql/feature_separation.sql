WITH unpivoted AS (
    SELECT is_fraud,
           unnest(['step', 'txn_type', 'amount', 'name_orig', 'old_balance_orig',
                   'new_balance_orig', 'name_dest', 'old_balance_dest', 'new_balance_dest'])
               AS column_name,
           unnest([step, txn_type, amount, name_orig, old_balance_orig, new_balance_orig, name_dest,
                   old_balance_dest, new_balance_dest]::DOUBLE[]) AS value
    FROM training_cases
), ranked AS (
    SELECT *, (rank() OVER upwards + count(*) OVER upwards) / 2 AS mean_rank,
           sum(is_fraud) OVER upwards / nullif(sum(is_fraud) OVER whole, 0) AS fraud_so_far,
           sum(1 - is_fraud) OVER upwards / nullif(sum(1 - is_fraud) OVER whole, 0) AS legit_so_far
    FROM unpivoted
    WHERE is_fraud IN (0, 1) AND isfinite(value)
    WINDOW whole AS (PARTITION BY column_name), upwards AS (PARTITION BY column_name ORDER BY value)
)
SELECT column_name, count(*) FILTER (is_fraud = 1) AS n_fraud,
       count(*) FILTER (is_fraud = 0) AS n_legit,
       (sum(mean_rank * is_fraud) - n_fraud * (n_fraud + 1) / 2) / nullif(n_fraud * n_legit, 0)
           AS auc,
       max(abs(fraud_so_far - legit_so_far)) AS ks
FROM ranked
GROUP BY column_name
