abs($1) < 10000000000000000
