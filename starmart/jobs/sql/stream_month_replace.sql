SELECT sk_data, registro_ans, delivered_at, count(*) AS row_count, {{members()}} AS total_vidas
FROM {{delivered_members}} SEMI JOIN stored_insurers USING (registro_ans)
GROUP BY sk_data, registro_ans, delivered_at
QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY sk_data)
