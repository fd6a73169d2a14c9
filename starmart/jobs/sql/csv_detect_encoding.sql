SELECT file_name, count(*) AS line_count,
       count(*) FILTER (regexp_matches(hex(line_bytes), '^(..)*[89A-F]')) AS non_ascii_lines,
       count(*) FILTER (try(decode(line_bytes)) IS NULL) AS invalid_utf8_lines,
       if(invalid_utf8_lines > non_ascii_lines / 2, 'ISO-8859-1', 'UTF-8') AS detected_charset,
       detected_charset = charset AS as_declared
FROM source_lines
GROUP BY file_name, charset
