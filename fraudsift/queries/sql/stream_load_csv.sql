SELECT file_name,
       count(*) FILTER (NOT is_skipped AND reason IS NULL) AS n_loaded,
       count(*) FILTER (NOT is_skipped AND reason IS NOT NULL) AS n_quarantined,
       count(*) FILTER (is_skipped) AS n_skipped,
       count(*) FILTER (NOT is_skipped AND reason IS NULL AND try_cast(fields[10] AS INTEGER) = 1)
           AS n_fraud
FROM judged_lines
GROUP BY file_name
