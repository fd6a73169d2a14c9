WITH kept AS (
    FROM {{insurer_ledger}} WHERE ano = 2024 AND trimestre = 3 AND modalidade = 'Cooperativa Médica'
), insurers AS (
    SELECT registro_ans, {{revenue()}} AS receita, {{expense()}} AS despesa FROM kept GROUP BY ALL
), visuals(visual, label, receita, despesa) AS (
    SELECT 'gauge', 'all', {{revenue()}}, {{expense()}} FROM kept
    UNION ALL
    SELECT 'cards', '084217', {{revenue()}}, {{expense()}} FROM kept WHERE registro_ans = '084217'
    UNION ALL (
        SELECT 'top_receita', * FROM insurers WHERE receita IS NOT NULL
        ORDER BY receita DESC, registro_ans LIMIT 10
    ) UNION ALL (
        SELECT 'top_resultado', * FROM insurers WHERE {{result()}} IS NOT NULL
        ORDER BY {{result()}} DESC, registro_ans LIMIT 10
    ) UNION ALL (
        SELECT 'bottom_resultado', * FROM insurers WHERE {{result()}} IS NOT NULL
        ORDER BY {{result()}}, registro_ans LIMIT 10
    )
)
SELECT *, {{result()}} AS resultado, {{percent(despesa, receita)}} AS sinistralidade_pct
FROM visuals
