WITH earlier AS (
    SELECT trimestre_ref, registro_ans, coalesce({{revenue()}}, 0) AS old_receita,
           coalesce({{expense()}}, 0) AS old_despesa
    FROM {{insurer_ledger}} GROUP BY ALL
), later AS (
    SELECT trimestre_ref, registro_ans, coalesce({{revenue()}}, 0) AS new_receita,
           coalesce({{expense()}}, 0) AS new_despesa
    FROM {{ledger_batch}} JOIN stored_insurers USING (sk_operadora) GROUP BY ALL
)
SELECT trimestre_ref, registro_ans, old_receita, new_receita, old_despesa, new_despesa,
       {{rounded_percent(old_despesa, old_receita)}} AS old_ratio_pct,
       {{rounded_percent(new_despesa, new_receita)}} AS new_ratio_pct,
       old_receita IS DISTINCT FROM new_receita OR old_despesa IS DISTINCT FROM new_despesa
           AS restated
FROM earlier FULL JOIN later USING (trimestre_ref, registro_ans)
WHERE trimestre_ref IN (SELECT trimestre_ref FROM earlier INTERSECT SELECT trimestre_ref FROM later)
