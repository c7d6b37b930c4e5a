WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS place,
           count(*) OVER (PARTITION BY file_name) AS n_lines
    FROM export_lines WHERE raw_line != ''
), headers AS (
    SELECT *,
           lead(place, 1, n_lines + 1) OVER (PARTITION BY file_name ORDER BY line_id) - place - 1
               AS n_records,
           [CASE WHEN p LIKE '"%"' THEN replace(p[2:-2], '""', '"') ELSE p END
            FOR p IN regexp_extract_all(',' || raw_line, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS names,
           string_split('step,type,amount,nameOrig,oldbalanceOrg,newbalanceOrig,nameDest,'
                        || 'oldbalanceDest,newbalanceDest,isFraud,isFlaggedFraud', ',') AS expected
    FROM placed WHERE place = 1 OR starts_with(raw_line, 'step,')
)
SELECT line_id, file_name, len(names)::INTEGER AS n_fields,
       CASE WHEN names = expected THEN 'ok'
            WHEN list_sort(names) = list_sort(expected) THEN 'reordered'
            ELSE 'different' END AS status,
       list_min([i FOR i IN range(1, 13) IF names[i] IS DISTINCT FROM expected[i]])::INTEGER
           AS bad_position,
       n_records
FROM headers
