WITH sides AS (
    SELECT true AS in_log, * EXCLUDE (txn_id) FROM transaction_log
    UNION ALL BY NAME
    SELECT false AS in_log, * EXCLUDE (txn_id, message_id, sent_at) FROM transaction_feed
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY message_id DESC) = 1
), encoded AS (
    SELECT in_log,
           [step,
            list_position(['CASH_IN', 'CASH_OUT', 'DEBIT', 'PAYMENT', 'TRANSFER'], txn_type) - 1,
            amount, try_cast(ltrim(name_orig, 'mMcC') AS BIGINT), old_balance_orig,
            new_balance_orig, try_cast(ltrim(name_dest, 'mMcC') AS BIGINT), old_balance_dest,
            new_balance_dest]::DOUBLE[] AS x
    FROM sides
    WHERE regexp_full_match(name_orig, '[mMcC]*[0-9]{1,18}')
      AND regexp_full_match(name_dest, '[mMcC]*[0-9]{1,18}')
), long AS (
    SELECT in_log, unnest(x) AS value,
           unnest(['step', 'txn_type', 'amount', 'name_orig', 'old_balance_orig',
                   'new_balance_orig', 'name_dest', 'old_balance_dest', 'new_balance_dest'])
               AS feature
    FROM encoded WHERE len([v FOR v IN x IF isfinite(v)]) = 9
), ladders AS (
    SELECT feature, list(value ORDER BY value) FILTER (WHERE in_log) AS ladder,
           count(*) FILTER (WHERE in_log) AS n, count(*) FILTER (WHERE NOT in_log) AS m
    FROM long GROUP BY feature
), cut AS (
    SELECT feature, n, m, [ladder[(k * n + 9) // 10] FOR k IN range(1, 10)] AS cuts
    FROM ladders WHERE n > 0 AND m > 0
), binned AS (
    SELECT feature, in_log, len([c FOR c IN cuts IF c < value]) AS bin
    FROM long JOIN cut USING (feature)
), counted AS (
    SELECT feature, bin, cuts[bin + 1] AS bin_hi,
           count(*) FILTER (WHERE in_log) AS n_log, count(*) FILTER (WHERE NOT in_log) AS n_feed,
           greatest(n_log / n, 0.0001) AS p, greatest(n_feed / m, 0.0001) AS q
    FROM (SELECT *, unnest(range(10)) AS bin FROM cut) LEFT JOIN binned USING (feature, bin)
    GROUP BY feature, bin, cuts, n, m
)
SELECT feature, bin::INTEGER AS bin, bin_hi, n_log, n_feed,
       sum((q - p) * ln(q / p)) OVER (PARTITION BY feature) AS psi
FROM counted
