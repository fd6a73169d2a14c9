SELECT sk_data, m.uf, count(*) AS row_count, {{members()}} AS total_vidas,
       coalesce({{focus_members()}}, 0) AS vidas_foco,
       {{rounded_percent(vidas_foco, total_vidas)}} AS market_share_pct
FROM {{member_batch}} m JOIN stored_insurers USING (sk_operadora)
GROUP BY sk_data, m.uf
