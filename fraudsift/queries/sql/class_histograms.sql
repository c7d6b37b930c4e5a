WITH unpivoted AS (
    SELECT is_fraud,
           unnest(['step', 'txn_type', 'amount', 'old_balance_orig', 'new_balance_orig',
                   'old_balance_dest', 'new_balance_dest', 'is_fraud', 'is_flagged_fraud'])
               AS column_name,
           unnest([step, txn_type, amount, old_balance_orig, new_balance_orig, old_balance_dest,
                   new_balance_dest, is_fraud, is_flagged_fraud]::DOUBLE[]) AS x
    FROM training_cases
    WHERE is_fraud IN (0, 1)
), framed AS (
    SELECT *, (min(x) OVER own = max(x) OVER own)::INTEGER / 2 AS margin,
           min(x) OVER own - margin AS lo, max(x) OVER own + margin AS hi
    FROM unpivoted
    WHERE isfinite(x)
    WINDOW own AS (PARTITION BY column_name)
), counts AS (
    SELECT column_name, least(49, floor((x - lo) * 50 / (hi - lo))) AS bin, is_fraud, count(*) AS n
    FROM framed GROUP BY ALL
), cells AS (
    SELECT *, (cell // 2)::INTEGER AS bin, (cell % 2)::INTEGER AS is_fraud
    FROM (SELECT *, unnest(range(100)) AS cell
          FROM (SELECT DISTINCT column_name, lo, hi FROM framed))
)
SELECT column_name, cells.bin, is_fraud, lo + bin * (hi - lo) / 50 AS bin_lo,
       lo + (bin + 1) * (hi - lo) / 50 AS bin_hi, coalesce(n, 0) AS n
FROM cells LEFT JOIN counts USING (column_name, bin, is_fraud)
