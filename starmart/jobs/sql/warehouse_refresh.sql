WITH listed AS (
    SELECT registro_ans FROM {{insurer_batch}}
), head_counts AS (
    SELECT m.*, p.cd_produto AS known_plan
    FROM (FROM {{cleaned_members}} SEMI JOIN listed USING (registro_ans) WHERE {{member_fits()}}) m
    LEFT JOIN {{plan_batch}} p USING (registro_ans, cd_produto)
), balances AS (
    FROM {{cleaned_ledger}} SEMI JOIN listed USING (registro_ans) WHERE {{ledger_fits()}}
), members AS (
    SELECT sk_data, registro_ans AS insurer, known_plan, qtd_beneficiarios FROM head_counts
    UNION ALL
    SELECT sk_data, sk_operadora::VARCHAR, sk_produto::VARCHAR, qtd_beneficiarios
    FROM stored_members ANTI JOIN head_counts USING (sk_data)
), ledger AS (
    SELECT trimestre_ref, registro_ans AS insurer, vl_saldo_final FROM balances
    UNION ALL
    SELECT trimestre_ref, sk_operadora::VARCHAR, vl_saldo_final
    FROM stored_ledger ANTI JOIN balances USING (trimestre_ref)
), dimensions AS (
    SELECT 'dim_calendario' AS table_name FROM {{load_dim_calendar}}
    UNION ALL SELECT 'dim_operadora' FROM {{merged_insurers}}
    UNION ALL SELECT 'dim_produto' FROM {{merged_plans}}
)
SELECT table_name, 'all' AS period_label, count(*) AS row_count FROM dimensions GROUP BY table_name
UNION ALL BY NAME
SELECT 'fact_beneficiarios' AS table_name, sk_data::VARCHAR AS period_label, count(*) AS row_count,
       count(DISTINCT insurer) AS insurers, count(*) - count(known_plan) AS without_plan,
       {{members()}} AS members
FROM members GROUP BY sk_data
UNION ALL BY NAME
SELECT 'fact_financeiro' AS table_name, trimestre_ref AS period_label, count(*) AS row_count,
       count(DISTINCT insurer) AS insurers, sum(vl_saldo_final)::DECIMAL(28, 2) AS closing_total
FROM ledger GROUP BY trimestre_ref
