SELECT count(*) FROM (FROM $1 QUALIFY count(*) OVER (PARTITION BY $2) > 1)
