CASE WHEN regexp_full_match({{strip($1)}}, '\d{4}-\d\d?') AND {{strip($1)}} NOT LIKE '0000%'
     THEN try_strptime({{strip($1)}}, '%Y-%m')::DATE END
