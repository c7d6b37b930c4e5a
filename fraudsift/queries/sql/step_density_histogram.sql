WITH steps AS (
    SELECT step::DOUBLE AS x, count(*) OVER () AS total, min(x) OVER () AS least_x,
           max(x) OVER () AS greatest_x,
           quantile_cont(x, 0.75) OVER () - quantile_cont(x, 0.25) OVER () AS iqr
    FROM transaction_log
    WHERE step IS NOT NULL
), framed AS (
    SELECT x, total,
           least(50, CASE WHEN iqr = 0 THEN floor(sqrt(total))
                          ELSE ceil((greatest_x - least_x) / (2 * iqr * pow(total, -1 / 3)))
                     END)::INTEGER AS k,
           least_x - (least_x = greatest_x)::INTEGER / 2 AS lo,
           greatest_x + (least_x = greatest_x)::INTEGER / 2 AS hi
    FROM steps
), counts AS (
    SELECT least(k - 1, floor((x - lo) * k / (hi - lo))) AS bin, count(*) AS n
    FROM framed GROUP BY bin
)
SELECT bin::INTEGER AS bin, lo + bin * (hi - lo) / k AS bin_lo,
       lo + (bin + 1) * (hi - lo) / k AS bin_hi, coalesce(counts.n, 0) AS n,
       coalesce(counts.n, 0) / (total * (hi - lo) / k) AS density
FROM (SELECT *, unnest(range(k)) AS bin FROM (SELECT DISTINCT total, k, lo, hi FROM framed))
LEFT JOIN counts USING (bin)
