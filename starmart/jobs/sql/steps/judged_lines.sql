-- Every data line with its file's column names, and the reason if it is no good record.
SELECT l.*, names,
       CASE WHEN NOT header_ok THEN 'header'
            WHEN text IS NULL THEN 'encoding'
            WHEN fields IS NULL THEN 'quoting'
            WHEN len(fields) < len(names) THEN 'too_few_fields'
            WHEN len(fields) > len(names) THEN 'too_many_fields' END AS reason
FROM {{split_lines}} l JOIN {{delivered_files}} USING (file_name)
WHERE is_data
