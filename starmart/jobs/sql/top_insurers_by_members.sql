SELECT (row_number() OVER (ORDER BY {{members()}} DESC, registro_ans))::INTEGER AS rank_no,
       registro_ans, nome_operadora, {{members()}} AS total_vidas
FROM {{insurer_members}}
GROUP BY registro_ans, nome_operadora
QUALIFY rank_no <= 10
