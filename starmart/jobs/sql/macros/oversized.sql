CASE WHEN length($1) > $2 THEN 'oversized: $1' END
