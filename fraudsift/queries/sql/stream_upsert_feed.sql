SELECT DISTINCT txn_id, message_id, * EXCLUDE (txn_id, message_id, sent_at)
FROM transaction_feed
WHERE message_id IN (SELECT max(message_id) FROM transaction_feed GROUP BY txn_id)
UNION ALL
SELECT txn_id, NULL, * EXCLUDE (txn_id)
FROM transaction_log
WHERE txn_id NOT IN (SELECT txn_id FROM transaction_feed)
