try_cast(regexp_extract({{strip($1)}}, '^([+-]?\d+)(\.\d+)?$', 1) AS INTEGER)
