WITH kept AS (
    SELECT *, strftime(sk_data, '%Y-%m') AS month
    FROM {{insurer_members}}
    WHERE ano = 2024 AND uf_operadora = 'CE' AND sk_produto IN (
        SELECT sk_produto FROM stored_plans p WHERE p.tipo_contratacao = 'Coletivo Empresarial'
    )
), visuals AS (
    SELECT CASE 0 WHEN grouping(modalidade) THEN 'modalidade' WHEN grouping(uf) THEN 'uf'
                  WHEN grouping(month) THEN 'mes' WHEN grouping(registro_ans) THEN 'top_operadoras'
                  ELSE 'cards' END AS visual,
           if(visual = 'cards', 'all', coalesce(modalidade, uf, month, registro_ans)) AS label,
           {{members()}} AS total_vidas, {{focus_members()}} AS vidas_foco,
           {{percent(vidas_foco, total_vidas)}} AS market_share_pct,
           count(DISTINCT sk_operadora) AS operadoras_ativas
    FROM kept
    GROUP BY GROUPING SETS ((), modalidade, uf, month, registro_ans)
)
FROM visuals
QUALIFY visual <> 'top_operadoras'
     OR row_number() OVER (PARTITION BY visual ORDER BY total_vidas DESC, label) <= 10
