-- One row per usable case and feature.
SELECT data_split, case_id, is_fraud,
       unnest(['step', 'txn_type', 'amount', 'name_orig', 'old_balance_orig', 'new_balance_orig',
               'name_dest', 'old_balance_dest', 'new_balance_dest']) AS feature,
       unnest(features) AS value
FROM (
    SELECT *, [step, txn_type, amount, name_orig, old_balance_orig, new_balance_orig, name_dest,
               old_balance_dest, new_balance_dest]::DOUBLE[] AS features
    FROM (SELECT 'train' AS data_split, * FROM training_cases
          UNION ALL SELECT 'holdout', * FROM holdout_cases)
)
WHERE is_fraud IN (0, 1) AND len([x FOR x IN features IF isfinite(x)]) = 9
