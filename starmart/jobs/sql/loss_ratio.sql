SELECT registro_ans, nome_fantasia, modalidade, uf_operadora, ano, trimestre, trimestre_ref,
       coalesce({{revenue()}}, 0) AS receita_eventos,
       coalesce({{expense()}}, 0) AS despesa_assistencial,
       {{rounded_percent(despesa_assistencial, receita_eventos)}} AS sinistralidade_pct
FROM {{insurer_ledger}}
GROUP BY ALL
