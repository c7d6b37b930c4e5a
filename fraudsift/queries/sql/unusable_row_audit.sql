WITH checks AS (
    SELECT txn_id, is_fraud, unnest([
        {'name': 'step', 'absent': step IS NULL, 'valid': true},
        ('txn_type', txn_type IS NULL, type_code IS NOT NULL),
        ('amount', amount IS NULL, isfinite(amount)),
        ('name_orig', name_orig IS NULL, regexp_full_match(name_orig, '[mMcC]*[0-9]{1,18}')),
        ('old_balance_orig', old_balance_orig IS NULL, isfinite(old_balance_orig)),
        ('new_balance_orig', new_balance_orig IS NULL, isfinite(new_balance_orig)),
        ('name_dest', name_dest IS NULL, regexp_full_match(name_dest, '[mMcC]*[0-9]{1,18}')),
        ('old_balance_dest', old_balance_dest IS NULL, isfinite(old_balance_dest)),
        ('new_balance_dest', new_balance_dest IS NULL, isfinite(new_balance_dest)),
        ('is_fraud', is_fraud IS NULL, is_fraud IN (0, 1))
    ], recursive := true)
    FROM coded_log
), faults AS (
    SELECT *, count(*) OVER (PARTITION BY txn_id) AS n_faults FROM checks WHERE absent OR NOT valid
)
SELECT name AS column_name, CASE WHEN absent THEN 'missing' ELSE 'invalid' END AS fault,
       count(*) AS n_rows, count(*) FILTER (is_fraud = 1) AS n_fraud,
       count(*) FILTER (n_faults = 1) AS n_only_fault, min(txn_id) AS first_txn_id
FROM faults
GROUP BY ALL
