SELECT * REPLACE (CASE WHEN lower(nome_fantasia) <> 'nan' THEN nome_fantasia END AS nome_fantasia)
FROM stored_insurers
