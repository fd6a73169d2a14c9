WITH groups AS (
    SELECT modalidade,
           if(contains(lower(nome_fantasia), 'coralume'), 'Coralumes', modalidade)
               AS grupo_modalidade,
           ano, uf, {{members()}} AS total_vidas
    FROM {{insurer_members}} WHERE uf IS NOT NULL GROUP BY ALL
), markets AS (
    SELECT ano, uf, sum(total_vidas) AS market FROM groups GROUP BY ALL
)
SELECT groups.*, {{rounded_percent(total_vidas, market)}} AS market_share_pct
FROM groups JOIN markets USING (ano, uf)
