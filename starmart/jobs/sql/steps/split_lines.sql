-- Every line with its decoded text and unquoted fields; each is null if it cannot be had.
WITH content AS (
    SELECT *,
           regexp_replace(
               if(line_no = 1, regexp_replace(hex(line_bytes), '^EFBBBF', ''), hex(line_bytes)),
               '0D$', ''
           ) AS digits
    FROM source_lines
), decoded AS (
    SELECT *,
           CASE charset WHEN 'UTF-8' THEN try(decode(unhex(digits)))
                ELSE array_to_string(
                    [chr(('0x' || byte)::INTEGER) FOR byte IN regexp_extract_all(digits, '..')], ''
                ) END AS text
    FROM content
)
SELECT * EXCLUDE (digits), line_no > 1 AND digits <> '' AS is_data,
       CASE WHEN regexp_full_match(text || ';', '(("([^"]|"")*"|[^";][^;]*|);)*') THEN [
           nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
           FOR field IN regexp_extract_all(text || ';', '("(?:[^"]|"")*"|[^";][^;]*|);', 1)
       ] END AS fields
FROM decoded
