SELECT *, (sum(total_vidas) OVER (PARTITION BY ano, mes, uf))::BIGINT AS total_vidas_mercado,
       {{rounded_percent(total_vidas, total_vidas_mercado)}} AS market_share_pct
FROM $1
