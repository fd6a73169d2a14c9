WITH insurers AS {{dim_insurer}},
plans AS {{dim_plan}},
members AS {{fact_members}},
ledger AS {{fact_ledger}},
cells AS (
    FROM {{cells('dim_operadora', insurers)}}
    UNION ALL FROM {{cells('dim_produto', plans)}}
    UNION ALL FROM {{cells('fact_beneficiarios', members)}}
    UNION ALL FROM {{cells('fact_financeiro', ledger)}}
)
SELECT table_name, column_name, size_limit, max(size)::INTEGER AS max_size,
       count(*) FILTER (size > size_limit) AS violations,
       if(violations = 0, 'pass', 'fail') AS status
FROM {{size_limits}} LEFT JOIN cells USING (table_name, column_name)
WHERE table_name <> 'dim_calendario' AND column_name NOT IN ('situacao', 'cobertura_acidente')
GROUP BY table_name, column_name, size_limit
