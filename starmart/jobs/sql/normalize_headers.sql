WITH files AS {{delivered_files}},
found AS (
    SELECT file_name, column_name, count(*) AS times, min(place)::INTEGER AS field_no,
           arg_min(field, place) AS header_text
    FROM (
        SELECT file_name, unnest(names) AS column_name, unnest(header) AS field,
               generate_subscripts(header, 1) AS place
        FROM files
    )
    WHERE column_name IS NOT NULL
    GROUP BY ALL
), expected AS (
    FROM files JOIN {{source_columns}} USING (source_name)
)
SELECT file_name, column_name, coalesce(times, 0)::INTEGER AS occurrences, field_no, header_text,
       coalesce(expected.need, 'extra') AS need, stored_column,
       occurrences > 1 OR (occurrences = 0 AND expected.need = 'required') AS blocks_load
FROM found FULL JOIN expected USING (file_name, column_name)
