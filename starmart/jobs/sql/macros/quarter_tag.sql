quarter($1) || 'T' || lpad(year($1)::VARCHAR, 4, '0')
