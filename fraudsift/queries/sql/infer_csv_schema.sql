SELECT file_name, column_position::INTEGER AS column_position, count(*) AS n_records,
       count(*) - count(field) AS n_null,
       CASE WHEN bool_and(field IS NOT NULL AND fits_bigint) THEN 'bigint'
            WHEN bool_and(field IS NULL OR fits_double) THEN 'double'
            ELSE 'string' END AS inferred_type
FROM (
    SELECT file_name, unnest(range(1, 12)) AS column_position, unnest(fields) AS field,
           unnest(is_bigint) AS fits_bigint, unnest(is_double) AS fits_double
    FROM judged_lines
    WHERE NOT is_skipped AND n_fields = 11
)
GROUP BY ALL
