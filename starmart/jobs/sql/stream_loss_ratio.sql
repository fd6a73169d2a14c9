SELECT registro_ans, trimestre_ref, coalesce({{revenue()}}, 0) AS receita,
       coalesce({{expense()}}, 0) AS despesa,
       {{rounded_percent(despesa, receita)}} AS sinistralidade_pct,
       if(NOT {{above(despesa, receita, 90)}}, 1, 0) AS flag_saudavel
FROM {{ledger_batch}} JOIN stored_insurers USING (sk_operadora)
GROUP BY registro_ans, trimestre_ref
