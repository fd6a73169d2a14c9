-- Arguments: the raw table, its column, and the name of the macro that reads it.
SELECT '$1' AS table_name, '$2' AS column_name, '$3' AS read_as,
       count(*) FILTER (coalesce({{strip($2)}}, '') = '') AS blank_rows,
       count({{$3($2)}}) AS readable_rows,
       count(*) FILTER ({{strip($2)}} <> '' AND {{$3($2)}} IS NULL) AS unreadable_rows
FROM $1
