WITH head_counts AS (
    FROM {{cleaned_members}} SEMI JOIN {{insurer_batch}} USING (registro_ans)
    WHERE {{member_fits()}}
), members AS (
    SELECT sk_data, uf, registro_ans, qtd_beneficiarios FROM head_counts
    UNION ALL
    SELECT sk_data, uf, registro_ans, qtd_beneficiarios
    FROM {{insurer_members}} ANTI JOIN head_counts USING (sk_data)
), totals AS (
    SELECT year(sk_data)::INTEGER AS ano, month(sk_data)::INTEGER AS mes, members.uf, modalidade,
           nome_fantasia, registro_ans, {{members()}} AS total_vidas
    FROM members JOIN {{merged_insurers}} USING (registro_ans)
    GROUP BY ALL
)
FROM {{shares_of(totals)}}
