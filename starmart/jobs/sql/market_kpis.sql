SELECT {{members()}} AS total_vidas, {{focus_members()}} AS vidas_foco,
       {{percent(vidas_foco, total_vidas)}} AS market_share_pct,
       count(DISTINCT sk_operadora) AS operadoras_ativas
FROM {{insurer_members}}
