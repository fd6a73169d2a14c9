WITH facts AS (
    SELECT 'beneficiarios' AS source_name, registro_ans, cd_produto, sk_data
    FROM {{cleaned_members}}
    UNION ALL
    SELECT 'financeiro', registro_ans, NULL, sk_data FROM {{cleaned_ledger}}
), missing AS (
    SELECT source_name, 'dim_produto' AS parent_table, registro_ans, cd_produto
    FROM facts ANTI JOIN stored_plans USING (registro_ans, cd_produto)
    WHERE registro_ans IS NOT NULL AND cd_produto IS NOT NULL
    UNION ALL BY NAME
    SELECT source_name, 'dim_operadora' AS parent_table, registro_ans
    FROM facts ANTI JOIN stored_insurers USING (registro_ans) WHERE registro_ans IS NOT NULL
    UNION ALL BY NAME
    SELECT source_name, 'dim_calendario' AS parent_table, sk_data
    FROM facts WHERE NOT {{in_calendar(sk_data)}}
)
SELECT *, count(*) AS row_count FROM missing GROUP BY ALL
