SELECT unnest(['step', 'txn_type', 'amount', 'name_orig', 'old_balance_orig', 'new_balance_orig',
               'name_dest', 'old_balance_dest', 'new_balance_dest', 'is_fraud',
               'is_flagged_fraud']) AS column_name,
       unnest(range(1, 12))::INTEGER AS column_position,
       unnest(['bigint', 'string', 'double', 'string', 'double', 'double', 'string', 'double',
               'double', 'int', 'int']) AS data_type,
       count(*) AS n_rows,
       unnest([count(step), count(txn_type), count(*) FILTER (NOT isnan(amount)), count(name_orig),
               count(*) FILTER (NOT isnan(old_balance_orig)),
               count(*) FILTER (NOT isnan(new_balance_orig)), count(name_dest),
               count(*) FILTER (NOT isnan(old_balance_dest)),
               count(*) FILTER (NOT isnan(new_balance_dest)), count(is_fraud),
               count(is_flagged_fraud)]) AS n_non_null
FROM transaction_log
