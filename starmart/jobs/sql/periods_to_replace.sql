WITH sides(table_name, period_label, stored_insurer, batch_insurer) AS (
    SELECT 'fact_beneficiarios', sk_data::VARCHAR, sk_operadora, NULL FROM stored_members
    UNION ALL SELECT 'fact_beneficiarios', sk_data::VARCHAR, NULL, sk_operadora
    FROM {{member_batch}}
    UNION ALL SELECT 'fact_financeiro', trimestre_ref, sk_operadora, NULL FROM stored_ledger
    UNION ALL SELECT 'fact_financeiro', trimestre_ref, NULL, sk_operadora FROM {{ledger_batch}}
)
SELECT table_name, period_label, count(stored_insurer) AS stored_rows,
       count(batch_insurer) AS batch_rows,
       CASE WHEN batch_rows = 0 THEN 'keep' WHEN stored_rows = 0 THEN 'add' ELSE 'replace' END
           AS load_action,
       if(load_action = 'replace',
          count(DISTINCT coalesce(stored_insurer, batch_insurer)) - count(DISTINCT batch_insurer),
          0) AS insurers_lost
FROM sides
GROUP BY table_name, period_label
