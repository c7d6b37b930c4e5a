WITH counts AS (
    SELECT count(*) FILTER (is_fraud = 1) AS fraud, count(*) FILTER (is_fraud = 0) AS legit,
           count(*) FILTER (is_flagged_fraud = 1) AS flagged,
           count(*) FILTER (is_flagged_fraud = 0) AS unflagged
    FROM transaction_log
), classes AS (
    SELECT unnest(['Fraud', 'Legitimate', 'Flagged', 'Unflagged']) AS class_name,
           unnest([fraud, legit, flagged, unflagged]) AS n,
           unnest([fraud + legit, fraud + legit, flagged + unflagged, flagged + unflagged]) AS total
    FROM counts
)
SELECT class_name, n, n / nullif(total, 0) AS class_share,
       printf('%d.%d%%', thousandths // 10, thousandths % 10) AS share_text
FROM (SELECT *, (2000 * n + total) // nullif(2 * total, 0) AS thousandths FROM classes)
