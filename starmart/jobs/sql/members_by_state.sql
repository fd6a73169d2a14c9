WITH states AS (
    SELECT uf, ano, mes, {{members()}} AS total_vidas, {{focus_members()}} AS own
    FROM {{insurer_members}} WHERE uf IS NOT NULL GROUP BY ALL
)
SELECT uf, total_vidas, (SELECT sum(total_vidas)::BIGINT FROM states) AS total_mercado,
       {{rounded_percent(total_vidas, (SELECT sum(total_vidas) FROM states))}} AS pct_mercado,
       coalesce(own, 0) AS vidas_foco, ano, mes
FROM states
