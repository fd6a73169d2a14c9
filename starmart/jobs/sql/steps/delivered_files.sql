-- Every file with its column names, and whether its header is sound.
WITH files AS (
    SELECT file_name, source_name, delivered_at, count(*) FILTER (is_data) AS data_lines,
           any_value(fields) FILTER (line_no = 1) AS header
    FROM {{split_lines}}
    GROUP BY ALL
), required AS (
    SELECT source_name, list(column_name) AS required_names
    FROM {{source_columns}} WHERE need = 'required' GROUP BY ALL
), named AS (
    SELECT *, [regexp_replace(lower(field), '[ /.]', '_', 'g') FOR field IN header] AS names
    FROM files JOIN required USING (source_name)
)
SELECT * EXCLUDE (required_names),
       coalesce(list_unique(names) = len(names) AND list_has_all(names, required_names), false)
           AS header_ok
FROM named
