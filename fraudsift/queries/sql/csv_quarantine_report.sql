SELECT line_id, file_name, n_fields, reason, bad_position
FROM judged_lines
WHERE NOT is_skipped AND reason IS NOT NULL
