left(upper({{strip($1)}}), 2)
