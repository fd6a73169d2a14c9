SELECT sk_data, sk_operadora, sk_produto, m.* EXCLUDE (sk_data, registro_ans, cd_produto)
FROM {{cleaned_members}} m
JOIN stored_insurers USING (registro_ans)
LEFT JOIN stored_plans USING (registro_ans, cd_produto)
WHERE sk_data IS NOT NULL
