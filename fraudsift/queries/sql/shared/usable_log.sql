-- The log rows that a model can learn from, with numeric features.
SELECT txn_id, step,
       (list_position(['CASH_IN', 'CASH_OUT', 'DEBIT', 'PAYMENT', 'TRANSFER'], txn_type) - 1)
           ::INTEGER AS txn_type,
       amount, ltrim(name_orig, 'mMcC')::BIGINT AS name_orig, old_balance_orig, new_balance_orig,
       ltrim(name_dest, 'mMcC')::BIGINT AS name_dest, old_balance_dest, new_balance_dest, is_fraud
FROM transaction_log AS log
WHERE log.txn_type IN ('CASH_IN', 'CASH_OUT', 'DEBIT', 'PAYMENT', 'TRANSFER')
  AND regexp_full_match(log.name_orig, '[mMcC]*[0-9]{1,18}')
  AND regexp_full_match(log.name_dest, '[mMcC]*[0-9]{1,18}')
  AND step IS NOT NULL AND isfinite(amount) AND is_fraud IN (0, 1)
  AND isfinite(old_balance_orig) AND isfinite(new_balance_orig)
  AND isfinite(old_balance_dest) AND isfinite(new_balance_dest)
