WITH totals AS (
    SELECT grouping(ano) = 0 AS by_ano, grouping(trimestre) = 0 AS by_trimestre,
           grouping(modalidade) = 0 AS by_modalidade, ano, trimestre, modalidade,
           {{revenue()}} AS receita, {{expense()}} AS despesa,
           sum(own) FILTER (grupo_conta = 'RECEITA_EVENTOS') AS own_revenue,
           sum(own) FILTER (grupo_conta = 'DESPESA_ASSISTENCIAL') AS own_expense
    FROM (
        SELECT *, CASE registro_ans WHEN '084217' THEN vl_saldo_final END AS own
        FROM {{insurer_ledger}}
    )
    GROUP BY CUBE (ano, trimestre, modalidade)
    HAVING count(*) > 0
)
SELECT * EXCLUDE (own_revenue, own_expense), {{result()}} AS resultado,
       {{percent(despesa, receita)}} AS sinistralidade_pct,
       {{percent(own_expense, own_revenue)}} AS sinistralidade_foco_pct
FROM totals
