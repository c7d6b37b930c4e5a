SELECT txn_id, step, type_code, amount, old_balance_orig, new_balance_orig, old_balance_dest,
       new_balance_dest, is_fraud, is_flagged_fraud
FROM coded_log
WHERE isfinite(amount) AND amount < 1000000
