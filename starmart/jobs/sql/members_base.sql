SELECT ano, mes, {{month_name(mes)}} AS nome_mes, uf, tipo_contratacao, nome_fantasia, modalidade,
       registro_ans, {{highlight('Mercado')}} AS destaque, {{members()}} AS total_vidas
FROM {{insurer_members}}
WHERE uf IS NOT NULL
GROUP BY ALL
