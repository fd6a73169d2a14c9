WITH entries AS {{insurer_ledger}},
leaves AS (
    SELECT registro_ans, sk_data, {{revenue()}} AS earned, {{expense()}} AS spent
    FROM entries e
    WHERE NOT EXISTS (
        FROM entries child
        WHERE child.sk_operadora = e.sk_operadora AND child.sk_data = e.sk_data
          AND child.cd_conta_contabil <> e.cd_conta_contabil
          AND starts_with(child.cd_conta_contabil, e.cd_conta_contabil)
    )
    GROUP BY ALL
), statements AS (
    SELECT registro_ans, sk_data, coalesce({{revenue()}}, 0) AS receita,
           coalesce({{expense()}}, 0) AS despesa
    FROM entries GROUP BY ALL
)
SELECT statements.*, {{rounded_percent(despesa, receita)}} AS sinistralidade_pct,
       coalesce(earned, 0) AS leaf_receita, coalesce(spent, 0) AS leaf_despesa,
       {{rounded_percent(leaf_despesa, leaf_receita)}} AS leaf_sinistralidade_pct
FROM statements JOIN leaves USING (registro_ans, sk_data)
