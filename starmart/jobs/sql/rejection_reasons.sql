WITH known AS (
    SELECT registro_ans, true AS is_known FROM {{insurer_batch}}
), judged(source_name, fault) AS (
    SELECT 'operadoras', coalesce(
        CASE WHEN registro_ans IS NULL THEN 'blank_key: registro_ans'
             WHEN row_no < max(row_no) OVER (PARTITION BY registro_ans) THEN 'superseded' END,
        {{oversized(registro_ans, 10)}}, {{oversized(nome_fantasia, 200)}},
        {{oversized(razao_social, 200)}}, {{oversized(modalidade, 100)}},
        {{oversized(municipio, 120)}}, {{oversized(cnpj, 18)}}
    )
    FROM {{cleaned_insurers}}
    UNION ALL
    SELECT 'produtos', coalesce(
        CASE WHEN registro_ans IS NULL THEN 'blank_key: registro_ans'
             WHEN cd_produto IS NULL THEN 'blank_key: cd_produto'
             WHEN row_no < max(row_no) OVER (PARTITION BY registro_ans, cd_produto)
             THEN 'superseded' END,
        {{oversized(registro_ans, 10)}}, {{oversized(cd_produto, 30)}},
        {{oversized(nome_plano, 300)}}, {{oversized(segmentacao, 100)}},
        {{oversized(tipo_contratacao, 80)}}, {{oversized(abrangencia, 80)}},
        {{oversized(situacao_produto, 60)}}
    )
    FROM {{cleaned_plans}}
    UNION ALL
    SELECT 'beneficiarios', coalesce(
        CASE WHEN sk_data IS NULL THEN 'unreadable_period'
             WHEN is_known IS NULL THEN 'unknown_insurer'
             WHEN NOT {{in_calendar(sk_data)}} THEN 'outside_calendar: sk_data' END,
        {{oversized(municipio, 120)}}, {{oversized(faixa_etaria, 30)}}, {{oversized(sexo, 1)}},
        {{oversized(tipo_contratacao, 80)}}
    )
    FROM {{cleaned_members}} LEFT JOIN known USING (registro_ans)
    UNION ALL
    SELECT 'financeiro', coalesce(
        CASE WHEN sk_data IS NULL THEN 'unreadable_period'
             WHEN is_known IS NULL THEN 'unknown_insurer'
             WHEN NOT {{in_calendar(sk_data)}} THEN 'outside_calendar: sk_data' END,
        {{oversized(cd_conta_contabil, 30)}}, {{oversized(descricao_conta, 300)}},
        CASE WHEN NOT {{storable(vl_saldo_inicial)}} THEN 'oversized: vl_saldo_inicial'
             WHEN NOT {{storable(vl_saldo_final)}} THEN 'oversized: vl_saldo_final' END
    )
    FROM {{cleaned_ledger}} LEFT JOIN known USING (registro_ans)
)
SELECT source_name, coalesce(fault, 'loadable') AS reason, count(*) AS row_count
FROM judged
GROUP BY ALL
