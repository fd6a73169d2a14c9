-- New rows have a null key, since its value is open.
FROM stored_plans ANTI JOIN $1 USING (registro_ans, cd_produto)
UNION ALL BY NAME
SELECT b.*, s.sk_produto, s.cobertura_acidente,
       coalesce(s.dt_carga, {{trial_load_time()}}) AS dt_carga
FROM $1 b LEFT JOIN stored_plans s USING (registro_ans, cd_produto)
