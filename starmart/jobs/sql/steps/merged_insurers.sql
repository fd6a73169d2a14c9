-- The insurer dimension after its upsert. New rows have a null key, since its value is open.
WITH batch AS {{insurer_batch}}
SELECT * REPLACE (CASE WHEN lower(nome_fantasia) <> 'nan' THEN nome_fantasia END AS nome_fantasia)
FROM (
    FROM stored_insurers ANTI JOIN batch USING (registro_ans)
    UNION ALL BY NAME
    SELECT b.*, s.sk_operadora, s.situacao, coalesce(s.dt_carga, {{trial_load_time()}}) AS dt_carga
    FROM batch b LEFT JOIN stored_insurers s USING (registro_ans)
)
