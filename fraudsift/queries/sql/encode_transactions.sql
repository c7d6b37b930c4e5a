SELECT txn_id, step, type_code, CASE WHEN type_code IS NULL THEN txn_type END AS other_type, amount,
       ltrim(name_orig, 'mMcC') AS name_orig, old_balance_orig, new_balance_orig,
       ltrim(name_dest, 'mMcC') AS name_dest, old_balance_dest, new_balance_dest,
       is_fraud, is_flagged_fraud
FROM coded_log
