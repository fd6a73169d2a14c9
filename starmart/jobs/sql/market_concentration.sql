WITH sellers AS (
    SELECT ano, mes, uf, registro_ans, {{members()}} AS own
    FROM {{insurer_members}} GROUP BY ALL HAVING own > 0
), shares AS (
    SELECT *, 100 * own / sum(own) OVER (PARTITION BY ano, mes, uf) AS share_pct FROM sellers
)
SELECT ano, mes, uf, count(*) AS insurers, sum(own)::BIGINT AS total_vidas,
       {{rounded_percent(max(own), sum(own))}} AS leader_share_pct,
       sum(share_pct * share_pct) AS hhi
FROM shares
GROUP BY ano, mes, uf
