-- Each insurer's plans, fact rows and totals after one uninterrupted refresh.
WITH listed AS (
    SELECT registro_ans FROM {{insurer_batch}}
), head_counts AS (
    FROM {{cleaned_members}} SEMI JOIN listed USING (registro_ans) WHERE {{member_fits()}}
), balances AS (
    FROM {{cleaned_ledger}} SEMI JOIN listed USING (registro_ans) WHERE {{ledger_fits()}}
), owned AS (
    SELECT registro_ans, cd_produto FROM {{merged_plans}}
    UNION ALL BY NAME SELECT registro_ans, qtd_beneficiarios FROM head_counts
    UNION ALL BY NAME SELECT registro_ans, vl_saldo_final FROM balances
    UNION ALL BY NAME
    SELECT registro_ans, qtd_beneficiarios
    FROM {{insurer_members}} ANTI JOIN head_counts USING (sk_data)
    UNION ALL BY NAME
    SELECT registro_ans, vl_saldo_final
    FROM {{insurer_ledger}} ANTI JOIN balances USING (trimestre_ref)
)
SELECT registro_ans, count(cd_produto) AS plans, count(qtd_beneficiarios) AS member_rows,
       coalesce({{members()}}, 0) AS members, count(vl_saldo_final) AS ledger_rows,
       coalesce(sum(vl_saldo_final), 0)::DECIMAL(28, 2) AS closing_total
FROM {{merged_insurers}} LEFT JOIN owned USING (registro_ans)
GROUP BY registro_ans
