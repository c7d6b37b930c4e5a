WITH zoomed AS (
    SELECT amount AS x, (min(x) OVER () = max(x) OVER ())::INTEGER / 2 AS margin,
           min(x) OVER () - margin AS lo, max(x) OVER () + margin AS hi
    FROM transaction_log
    WHERE isfinite(amount) AND amount < 1000000
), counts AS (
    SELECT least(9, floor((x - lo) * 10 / (hi - lo))) AS bin, count(*) AS n FROM zoomed GROUP BY bin
)
SELECT bin::INTEGER AS bin, lo + bin * (hi - lo) / 10 AS bin_lo,
       lo + (bin + 1) * (hi - lo) / 10 AS bin_hi, coalesce(n, 0) AS n,
       (SELECT avg(amount) FROM transaction_log WHERE isfinite(amount)) AS mean_amount
FROM (SELECT *, unnest(range(10)) AS bin FROM (SELECT DISTINCT lo, hi FROM zoomed))
LEFT JOIN counts USING (bin)
