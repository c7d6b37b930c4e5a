SELECT sent_at::DATE AS sent_day, floor(amount / 100000)::INTEGER AS bin,
       count(DISTINCT message_id) AS n,
       count(DISTINCT message_id) FILTER (is_flagged_fraud = 1) AS n_flagged
FROM transaction_feed
WHERE sent_at IS NOT NULL AND isfinite(amount) AND amount >= 0 AND amount < 1000000
GROUP BY ALL
