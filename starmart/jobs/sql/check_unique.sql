WITH listed AS (
    SELECT 'operadoras' AS source_name, {{insurer_key(registro_operadora)}} AS registro_ans,
           NULL AS cd_produto, row_no,
           [cnpj, razao_social, nome_fantasia, modalidade, cidade, uf, data_registro_ans] AS rest
    FROM raw_insurers
    UNION ALL
    SELECT 'produtos', {{insurer_key(registro_operadora)}}, {{strip(cd_plano)}}, row_no,
           [nm_plano, sgmt_assistencial, gr_contratacao, abrangencia_cobertura, fator_moderador,
            dt_registro_plano, situacao_plano]
    FROM raw_plans WHERE {{strip(cd_plano)}} <> ''
)
SELECT source_name, registro_ans, cd_produto, count(*) AS row_count,
       count(DISTINCT rest) AS versions, min(row_no) AS first_row_no, max(row_no) AS last_row_no
FROM listed
WHERE registro_ans IS NOT NULL
GROUP BY ALL
HAVING row_count > 1
