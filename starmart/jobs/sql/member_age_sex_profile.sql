WITH bands AS (
    SELECT sk_data, faixa_etaria, sexo, {{members()}} AS total_vidas,
           coalesce({{focus_members()}}, 0) AS vidas_foco
    FROM {{insurer_members}} GROUP BY ALL
), months AS (
    SELECT sk_data, sum(total_vidas) AS market, sum(vidas_foco) AS own FROM bands GROUP BY ALL
)
SELECT bands.*, {{rounded_percent(total_vidas, market)}} AS market_mix_pct,
       {{rounded_percent(vidas_foco, own)}} AS focus_mix_pct,
       {{rounded_percent(vidas_foco, total_vidas)}} AS focus_share_pct
FROM bands JOIN months USING (sk_data)
