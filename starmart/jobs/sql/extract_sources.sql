WITH staged AS (
    SELECT file_name, count(DISTINCT line_no) AS records,
           count(*) FILTER ({{field(column_name)}} IS NULL) AS nulls
    FROM {{judged_lines}} JOIN {{source_columns}} USING (source_name)
    WHERE reason IS NULL
    GROUP BY file_name
)
SELECT file_name, source_name, delivered_at, header_ok, data_lines,
       coalesce(records, 0) AS staged_rows, data_lines - staged_rows AS rejected_lines,
       coalesce(nulls, 0) AS null_values
FROM {{delivered_files}} LEFT JOIN staged USING (file_name)
