SELECT 'dim_operadora' AS tabela, (SELECT count(*) FROM stored_insurers) AS row_count
UNION ALL VALUES
    ('dim_produto', (SELECT count(*) FROM stored_plans)),
    ('fact_beneficiarios', (SELECT count(*) FROM stored_members)),
    ('fact_financeiro', (SELECT count(*) FROM stored_ledger))
