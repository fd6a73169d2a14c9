-- The plan dimension after an upsert that updates only the status. New rows have a null key.
WITH batch AS {{plan_batch}}
SELECT s.* REPLACE (
    if(b.cd_produto IS NULL, s.situacao_produto, b.situacao_produto) AS situacao_produto
)
FROM stored_plans s LEFT JOIN batch b USING (registro_ans, cd_produto)
UNION ALL BY NAME
SELECT *, {{trial_load_time()}} AS dt_carga
FROM batch ANTI JOIN stored_plans USING (registro_ans, cd_produto)
