SELECT txn_id, CASE is_fraud WHEN 1 THEN 'Fraud' WHEN 0 THEN 'Legitimate' END AS label_class,
       CASE is_flagged_fraud WHEN 1 THEN 'Flagged' WHEN 0 THEN 'Unflagged' END AS flag_class
FROM transaction_log
WHERE label_class IS NOT NULL OR flag_class IS NOT NULL
