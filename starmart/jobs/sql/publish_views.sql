SELECT 'dim_calendario' AS object_name, 'table' AS object_kind, count(*) AS row_count,
       10 AS column_count, NULL::DECIMAL(28, 2) AS control_total
FROM {{load_dim_calendar}}
UNION ALL SELECT 'dim_operadora', 'table', count(*), 11, NULL FROM stored_insurers
UNION ALL SELECT 'dim_produto', 'table', count(*), 12, NULL FROM stored_plans
UNION ALL SELECT 'fact_beneficiarios', 'table', count(*), 11, {{members()}} FROM stored_members
UNION ALL
SELECT 'fact_financeiro', 'table', count(*), 10, sum(vl_saldo_final)::DECIMAL(28, 2)
FROM stored_ledger
UNION ALL
SELECT 'vw_sinistralidade', 'view', count(*), 10, sum(receita_eventos)::DECIMAL(28, 2)
FROM {{loss_ratio}}
UNION ALL
SELECT 'vw_market_share', 'view', count(*), 9, sum(total_vidas)::BIGINT FROM {{market_share}}
