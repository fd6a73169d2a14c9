-- Arguments: table, key column, pattern of its text columns, and its control column.
SELECT count(*) AS row_count, min($2) AS min_key, max($2) AS max_key,
       coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_values,
       coalesce(sum(length(texts)), 0)::BIGINT AS text_length,
       sum(control)::DECIMAL(28, 2) AS control_total
FROM (
    SELECT $2, $4 AS control, [unpack(columns(*)::VARCHAR)] AS cells, concat(*columns($3)) AS texts
    FROM $1
)
