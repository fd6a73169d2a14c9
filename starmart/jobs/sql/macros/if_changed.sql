CASE WHEN b.$1 IS DISTINCT FROM s.$1 THEN '$1' END
