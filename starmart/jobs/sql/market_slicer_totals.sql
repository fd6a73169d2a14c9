SELECT grouping(ano) = 0 AS by_ano, grouping(uf) = 0 AS by_uf,
       grouping(tipo_contratacao) = 0 AS by_contratacao, ano, uf, tipo_contratacao,
       {{members()}} AS total_vidas, {{focus_members()}} AS vidas_foco,
       {{percent(vidas_foco, total_vidas)}} AS market_share_pct,
       count(DISTINCT sk_operadora) AS operadoras_ativas
FROM {{insurer_members}}
GROUP BY CUBE (ano, uf, tipo_contratacao)
HAVING count(*) > 0
