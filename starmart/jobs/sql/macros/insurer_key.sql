repeat('0', greatest(6 - length({{strip($1)}}), 0)) || nullif({{strip($1)}}, '')
