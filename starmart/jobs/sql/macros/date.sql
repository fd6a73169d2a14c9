CASE WHEN regexp_matches({{strip($1)}}, '^0000-|/0000$') THEN NULL
     WHEN regexp_full_match({{strip($1)}}, '\d\d/\d\d/\d{4}')
     THEN try_strptime({{strip($1)}}, '%d/%m/%Y')::DATE
     WHEN regexp_full_match({{strip($1)}}, '\d{4}-\d\d-\d\d([T ]\d\d?:\d\d.*)?')
     THEN try_strptime(left({{strip($1)}}, 10), '%Y-%m-%d')::DATE END
