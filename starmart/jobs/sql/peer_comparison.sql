SELECT registro_ans, nome_operadora, {{highlight('Mercado')}} AS destaque,
       {{members()}} AS total_vidas
FROM {{insurer_members}}
WHERE modalidade = 'Cooperativa Médica'
GROUP BY ALL
