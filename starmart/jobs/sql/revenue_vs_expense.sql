SELECT registro_ans, nome_operadora, modalidade, uf_operadora, trimestre_ref, ano, trimestre,
       {{highlight('Mercado')}} AS destaque,
       coalesce({{revenue()}}, 0) AS receita_assistencial,
       coalesce({{expense()}}, 0) AS despesa_assistencial,
       {{rounded_percent(despesa_assistencial, receita_assistencial)}} AS sinistralidade_pct,
       (receita_assistencial - despesa_assistencial)::DECIMAL(28, 2) AS resultado_assistencial
FROM {{insurer_ledger}}
GROUP BY ALL
