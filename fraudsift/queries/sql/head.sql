SELECT * FROM transaction_log ORDER BY txn_id LIMIT 5
