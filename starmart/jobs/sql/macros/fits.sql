coalesce(length($1), 0) <= $2
