FROM {{fact_members}} WHERE {{member_fits()}}
