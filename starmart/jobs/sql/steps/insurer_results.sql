-- Each insurer's finance measures over all periods.
SELECT registro_ans, nome_operadora, {{revenue()}} AS receita, {{expense()}} AS despesa,
       {{result()}} AS resultado, {{percent(despesa, receita)}} AS sinistralidade_pct
FROM {{insurer_ledger}}
GROUP BY registro_ans, nome_operadora
