SELECT *
FROM transaction_log
WHERE txn_id IN (SELECT txn_id FROM detector_scores WHERE prediction = 1)
