-- Every export line with its fields and, if it cannot be loaded, the reason.
WITH split AS (
    SELECT *, raw_line = '' OR starts_with(raw_line, 'step,') AS is_skipped,
           regexp_extract_all(',' || raw_line, ',("(?:[^"]|"")*"|[^,]*)', 1) AS pieces
    FROM export_lines
), unquoted AS (
    SELECT *, len(pieces)::INTEGER AS n_fields,
           [CASE WHEN p LIKE '"%"' THEN replace(p[2:-2], '""', '"') ELSE p END FOR p IN pieces]
               AS texts
    FROM split
), nulled AS (
    SELECT *, [CASE WHEN t NOT IN ('', 'NA', 'NaN') THEN t END FOR t IN texts] AS fields
    FROM unquoted
), tested AS (
    SELECT *,
           [regexp_full_match(f, '[+-]?[0-9]+') AND try_cast(f AS BIGINT) IS NOT NULL
            FOR f IN fields] AS is_bigint,
           [regexp_full_match(f, '[+-]?[0-9]+') AND try_cast(f AS INTEGER) IS NOT NULL
            FOR f IN fields] AS is_int,
           [regexp_full_match(f, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND coalesce(isfinite(try_cast(f AS DOUBLE)), false) FOR f IN fields] AS is_double
    FROM nulled
), located AS (
    SELECT *, CASE WHEN n_fields = 11 THEN list_min([
               i FOR i IN [1, 3, 5, 6, 8, 9, 10, 11]
               IF fields[i] IS NOT NULL
                  AND NOT CASE WHEN i = 1 THEN is_bigint[i] WHEN i >= 10 THEN is_int[i]
                               ELSE is_double[i] END
           ]) END AS bad_position
    FROM tested
)
SELECT *, CASE WHEN n_fields != 11 THEN 'field_count'
               WHEN bad_position IS NOT NULL THEN 'bad_number' END AS reason
FROM located
