WITH steps AS (
    SELECT step, stddev_samp(step) OVER () * pow(count(*) OVER (), -0.2) AS h,
           min(step) OVER () AS lo, max(step) OVER () AS hi
    FROM transaction_log
    WHERE step IS NOT NULL
), kernels AS (
    SELECT *, lo - 3 * h + point_no * (hi - lo + 6 * h) / 99 AS x
    FROM (SELECT *, unnest(range(100))::INTEGER AS point_no FROM steps WHERE lo < hi)
)
SELECT point_no, x, avg(exp(-pow((x - step) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density,
       h AS bandwidth
FROM kernels
GROUP BY ALL
