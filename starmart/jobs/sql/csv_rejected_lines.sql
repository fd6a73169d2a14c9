SELECT file_name, line_no, source_name, reason, line_bytes
FROM {{judged_lines}}
WHERE reason IS NOT NULL
