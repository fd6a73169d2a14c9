WITH calendar AS {{load_dim_calendar}},
cells AS (
    FROM {{cells('dim_calendario', calendar)}}
    UNION ALL FROM {{cells('dim_operadora', stored_insurers)}}
    UNION ALL FROM {{cells('dim_produto', stored_plans)}}
    UNION ALL FROM {{cells('fact_beneficiarios', stored_members)}}
    UNION ALL FROM {{cells('fact_financeiro', stored_ledger)}}
), required AS (
    SELECT table_name, unnest(names) AS column_name
    FROM (VALUES
        ('dim_calendario', ['sk_data', 'ano', 'semestre', 'trimestre', 'mes', 'nome_mes',
                            'semana_ano', 'dia', 'dia_semana']),
        ('dim_operadora', ['sk_operadora', 'registro_ans', 'dt_carga']),
        ('dim_produto', ['sk_produto', 'registro_ans', 'cd_produto', 'dt_carga']),
        ('fact_beneficiarios', ['sk_beneficiarios', 'sk_data', 'sk_operadora', 'dt_carga']),
        ('fact_financeiro', ['sk_financeiro', 'sk_data', 'sk_operadora', 'dt_carga'])
    ) declared(table_name, names)
), findings(table_name, constraint_kind, column_name, violations) AS (
    SELECT table_name, 'size', column_name, count(*) FILTER (size > size_limit)
    FROM {{size_limits}} LEFT JOIN cells USING (table_name, column_name) GROUP BY ALL
    UNION ALL
    SELECT table_name, 'not_null', column_name, count(cells.column_name) - count(value)
    FROM required LEFT JOIN cells USING (table_name, column_name) GROUP BY ALL
    UNION ALL VALUES
        ('dim_calendario', 'unique', 'sk_data', {{rows_sharing(calendar, sk_data)}}),
        ('dim_operadora', 'unique', 'sk_operadora',
         {{rows_sharing(stored_insurers, sk_operadora)}}),
        ('dim_operadora', 'unique', 'registro_ans',
         {{rows_sharing(stored_insurers, registro_ans)}}),
        ('dim_produto', 'unique', 'sk_produto', {{rows_sharing(stored_plans, sk_produto)}}),
        ('dim_produto', 'unique', 'registro_ans,cd_produto',
         {{rows_sharing(stored_plans, registro_ans,cd_produto)}}),
        ('fact_beneficiarios', 'unique', 'sk_beneficiarios',
         {{rows_sharing(stored_members, sk_beneficiarios)}}),
        ('fact_financeiro', 'unique', 'sk_financeiro',
         {{rows_sharing(stored_ledger, sk_financeiro)}}),
        ('fact_beneficiarios', 'foreign_key', 'sk_data',
         {{rows_without_parent(stored_members, calendar, sk_data)}}),
        ('fact_beneficiarios', 'foreign_key', 'sk_operadora',
         {{rows_without_parent(stored_members, stored_insurers, sk_operadora)}}),
        ('fact_beneficiarios', 'foreign_key', 'sk_produto',
         {{rows_without_parent(stored_members, stored_plans, sk_produto)}}),
        ('fact_financeiro', 'foreign_key', 'sk_data',
         {{rows_without_parent(stored_ledger, calendar, sk_data)}}),
        ('fact_financeiro', 'foreign_key', 'sk_operadora',
         {{rows_without_parent(stored_ledger, stored_insurers, sk_operadora)}})
)
SELECT *, if(violations = 0, 'pass', 'fail') AS status FROM findings
