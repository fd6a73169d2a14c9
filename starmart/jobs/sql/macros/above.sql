CASE WHEN $2 > 0 THEN 100 * $1 > $3 * $2 WHEN $2 < 0 THEN 100 * $1 < $3 * $2 END
