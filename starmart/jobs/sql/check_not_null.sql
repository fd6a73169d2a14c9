WITH members AS (
    FROM {{cleaned_members}} LEFT JOIN stored_insurers USING (registro_ans)
), ledger AS (
    FROM {{cleaned_ledger}} LEFT JOIN stored_insurers USING (registro_ans)
), counts(table_name, column_name, row_count, filled) AS (
    SELECT 'dim_operadora', 'registro_ans', count(*), count(registro_ans) FROM {{cleaned_insurers}}
    UNION ALL SELECT 'dim_produto', 'registro_ans', count(*), count(registro_ans)
    FROM {{cleaned_plans}}
    UNION ALL SELECT 'dim_produto', 'cd_produto', count(*), count(cd_produto) FROM {{cleaned_plans}}
    UNION ALL SELECT 'fact_beneficiarios', 'sk_data', count(*), count(sk_data) FROM members
    UNION ALL SELECT 'fact_beneficiarios', 'sk_operadora', count(*), count(sk_operadora)
    FROM members
    UNION ALL SELECT 'fact_financeiro', 'sk_data', count(*), count(sk_data) FROM ledger
    UNION ALL SELECT 'fact_financeiro', 'sk_operadora', count(*), count(sk_operadora) FROM ledger
)
SELECT * EXCLUDE (filled), row_count - filled AS null_count,
       if(null_count = 0, 'pass', 'fail') AS status
FROM counts
