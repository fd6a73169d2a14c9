WITH types AS (
    SELECT modalidade, {{members()}} AS total_vidas FROM {{insurer_members}} GROUP BY ALL
)
SELECT *, {{rounded_percent(total_vidas, (SELECT sum(total_vidas) FROM types))}} AS market_share_pct
FROM types
