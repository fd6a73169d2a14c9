SELECT sk_data, sk_operadora, l.* EXCLUDE (sk_data, registro_ans)
FROM {{cleaned_ledger}} l JOIN stored_insurers USING (registro_ans)
WHERE sk_data IS NOT NULL
