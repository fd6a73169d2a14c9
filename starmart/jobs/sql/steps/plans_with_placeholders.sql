-- The plan dimension plus the codes that head counts use. New rows have a null key.
FROM stored_plans
UNION ALL BY NAME
SELECT DISTINCT registro_ans, cd_produto, {{trial_load_time()}} AS dt_carga
FROM {{cleaned_members}} ANTI JOIN stored_plans USING (registro_ans, cd_produto)
WHERE length(registro_ans) <= 10 AND length(cd_produto) <= 30
