SELECT ltrim(name, 'mMcC')::BIGINT AS account_number, count(DISTINCT name) AS n_spellings,
       min(name) AS first_spelling, max(name) AS last_spelling, count(*) AS n_uses
FROM (SELECT unnest([name_orig, name_dest]) AS name FROM transaction_log)
WHERE regexp_full_match(name, '[mMcC]*[0-9]{1,18}')
GROUP BY account_number
HAVING n_spellings > 1
