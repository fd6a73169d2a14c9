WITH records AS (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_no) <= 50000 AS sampled
    FROM {{judged_lines}} WHERE reason IS NULL
), cells AS (
    SELECT *, regexp_full_match(value, '-?\d{1,18}') AS is_bigint,
           regexp_full_match(value, '-?\d+(\.\d+)?') AS is_double,
           regexp_full_match(value, '\d{4}-\d\d-\d\d') AND {{date(value)}} IS NOT NULL AS is_date
    FROM (
        SELECT file_name, sampled, unnest(names) AS column_name, unnest(fields) AS value
        FROM records
    )
    WHERE value IS NOT NULL
), columns AS (
    SELECT file_name, unnest(names) AS column_name FROM {{delivered_files}} WHERE header_ok
)
SELECT file_name, column_name,
       CASE WHEN bool_and(is_bigint) FILTER (sampled) THEN 'bigint'
            WHEN bool_and(is_double) FILTER (sampled) THEN 'double'
            WHEN bool_and(is_date) FILTER (sampled) THEN 'date'
            ELSE 'string' END AS inferred_type,
       count(value) AS value_count,
       CASE inferred_type WHEN 'bigint' THEN count(*) FILTER (NOT is_bigint)
                          WHEN 'double' THEN count(*) FILTER (NOT is_double)
                          WHEN 'date' THEN count(*) FILTER (NOT is_date)
                          ELSE 0 END AS misfits,
       if(inferred_type = 'bigint', count(*) FILTER (is_bigint AND value LIKE '0_%'), 0)
           AS lost_zeros
FROM columns LEFT JOIN cells USING (file_name, column_name)
GROUP BY file_name, column_name
