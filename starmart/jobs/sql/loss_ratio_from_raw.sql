SELECT registro_ans, nome_fantasia, modalidade, uf AS uf_operadora, year(sk_data)::INTEGER AS ano,
       quarter(sk_data)::INTEGER AS trimestre, trimestre_ref,
       coalesce({{revenue()}}, 0) AS receita_eventos,
       coalesce({{expense()}}, 0) AS despesa_assistencial,
       {{rounded_percent(despesa_assistencial, receita_eventos)}} AS sinistralidade_pct
FROM {{cleaned_ledger}} JOIN {{dim_insurer}} USING (registro_ans)
WHERE {{ledger_fits()}}
GROUP BY registro_ans, nome_fantasia, modalidade, uf, ano, trimestre, trimestre_ref
