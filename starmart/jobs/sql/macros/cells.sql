-- One row per value of a table, with its size. Arguments: the table's name, and its rows.
SELECT $1 AS table_name, column_name, value,
       length(if(column_name LIKE 'vl_saldo%', regexp_extract(value, '\d+'), value)) AS size
FROM (SELECT columns(*)::VARCHAR FROM $2)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (columns(*)))
