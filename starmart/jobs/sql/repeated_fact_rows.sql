WITH numbered AS (
    SELECT 'fact_beneficiarios' AS table_name, sk_data::VARCHAR AS period_label,
           qtd_beneficiarios::DECIMAL(18, 2) AS amount,
           row_number() OVER (
               PARTITION BY sk_data, sk_operadora, sk_produto, uf, municipio, faixa_etaria, sexo,
                            tipo_contratacao, qtd_beneficiarios
           ) AS copy_no
    FROM stored_members
    UNION ALL
    SELECT 'fact_financeiro', trimestre_ref, vl_saldo_final,
           row_number() OVER (
               PARTITION BY sk_data, sk_operadora, cd_conta_contabil, descricao_conta, grupo_conta,
                            vl_saldo_inicial, vl_saldo_final, trimestre_ref
           )
    FROM stored_ledger
)
SELECT table_name, period_label, count(*) AS row_count,
       count(*) FILTER (copy_no > 1) AS repeated_rows,
       sum(amount)::DECIMAL(28, 2) AS control_total,
       sum(if(copy_no > 1, amount, 0))::DECIMAL(28, 2) AS repeated_total
FROM numbered
GROUP BY ALL
