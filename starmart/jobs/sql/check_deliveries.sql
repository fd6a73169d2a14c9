WITH required AS (
    SELECT source_name, list(column_name ORDER BY column_name) AS required_names
    FROM {{source_columns}} WHERE need = 'required' GROUP BY ALL
), files AS (
    SELECT *, CASE
        WHEN header_ok THEN NULL
        WHEN file_name NOT IN (SELECT file_name FROM source_lines WHERE line_no = 1)
            THEN 'is missing'
        WHEN names IS NULL THEN 'is unreadable'
        WHEN list_count(names) < len(names) THEN 'has an unnamed column'
        WHEN list_unique(names) < len(names) THEN 'repeats a column'
        ELSE 'lacks ' || array_to_string(
            [name FOR name IN required_names IF NOT list_contains(names, name)], ', '
        ) END AS fault
    FROM {{delivered_files}} JOIN required USING (source_name)
), deliveries AS (
    SELECT delivered_at, count(*) AS files, count(fault) AS faulty_files,
           sum(data_lines)::BIGINT AS data_lines, list(source_name) AS present,
           min(file_name || ': header ' || fault) AS first_fault
    FROM files
    GROUP BY delivered_at
), judged AS (
    SELECT *, array_to_string([
        name FOR name IN ['operadoras', 'produtos', 'beneficiarios', 'financeiro']
        IF NOT list_contains(present, name)
    ], ', ') AS lacking
    FROM deliveries
)
SELECT delivered_at, files, faulty_files, data_lines,
       nullif(concat_ws('; ', 'no file of source ' || nullif(lacking, ''), first_fault), '')
           AS refusal
FROM judged
