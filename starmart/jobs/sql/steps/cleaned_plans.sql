-- Every catalogue row, cleaned.
SELECT row_no, {{insurer_key(registro_operadora)}} AS registro_ans,
       nullif({{strip(cd_plano)}}, '') AS cd_produto,
       nm_plano AS nome_plano, sgmt_assistencial AS segmentacao,
       CASE gr_contratacao WHEN 'IND' THEN 'Individual' WHEN 'COL_EMP' THEN 'Coletivo Empresarial'
            ELSE gr_contratacao END AS tipo_contratacao,
       abrangencia_cobertura AS abrangencia,
       if(fator_moderador ILIKE '%copart%', 'S', 'N') AS coparticipacao,
       {{date(dt_registro_plano)}} AS dt_registro_produto, situacao_plano AS situacao_produto
FROM raw_plans
