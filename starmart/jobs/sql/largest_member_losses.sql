SELECT sk_data,
       (row_number() OVER (PARTITION BY sk_data ORDER BY change_vidas, registro_ans))::INTEGER
           AS rank_no,
       registro_ans, coalesce(nome_fantasia, razao_social) AS nome_operadora, total_vidas,
       change_vidas
FROM {{member_change}} JOIN stored_insurers USING (registro_ans)
WHERE change_vidas < 0
QUALIFY rank_no <= 10
