SELECT registro_ans, 'CORALUME LITORAL' AS nome_operadora, 'CE' AS uf,
       trimestre_ref, ano, trimestre,
       coalesce({{revenue()}}, 0) AS receita, coalesce({{expense()}}, 0) AS despesa,
       {{rounded_percent(despesa, receita)}} AS sinistralidade_pct,
       if(NOT {{above(despesa, receita, 90)}}, 1, 0) AS flag_saudavel
FROM {{insurer_ledger}}
WHERE registro_ans = '084217'
GROUP BY registro_ans, trimestre_ref, ano, trimestre
