WITH market AS (
    SELECT {{revenue()}} AS receita, coalesce({{expense()}}, 0) AS despesa FROM stored_ledger
), checks(check_no, check_name, table_name, observed, low, high) AS (
    SELECT 1, 'min_rows', 'dim_operadora', count(*)::DOUBLE, 100, NULL FROM stored_insurers
    UNION ALL SELECT 2, 'min_rows', 'dim_produto', count(*), 10, NULL FROM stored_plans
    UNION ALL SELECT 3, 'min_rows', 'fact_beneficiarios', count(*), 1, NULL FROM stored_members
    UNION ALL SELECT 4, 'min_rows', 'fact_financeiro', count(*), 1, NULL FROM stored_ledger
    UNION ALL
    SELECT 5, 'key_present', 'dim_operadora', count(*), 1, NULL
    FROM stored_insurers WHERE registro_ans = '084217'
    UNION ALL
    SELECT 6, 'null_rate', 'fact_beneficiarios',
           coalesce(avg(if(sk_operadora IS NULL, 100, 0)), 0), 0, 5
    FROM stored_members
    UNION ALL
    SELECT 7, 'null_rate', 'fact_financeiro',
           coalesce(avg(if(sk_operadora IS NULL, 100, 0)), 0), 0, 5
    FROM stored_ledger
    UNION ALL
    SELECT 8, 'ratio_range', 'fact_financeiro', {{percent(despesa, receita)}}, 20, 200 FROM market
), judged AS (
    SELECT * EXCLUDE (low, high),
           CASE WHEN observed IS NULL THEN 'warn'
                WHEN observed < low OR observed > high THEN 'fail' ELSE 'pass' END AS status
    FROM checks
)
SELECT *,
       check_no <= coalesce((SELECT min(check_no) FROM judged WHERE status = 'fail'), 8) AS reached
FROM judged
