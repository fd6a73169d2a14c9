-- Every head count, cleaned, with natural keys.
SELECT {{month(id_cmpt_movel)}} AS sk_data, {{insurer_key(cd_operadora)}} AS registro_ans,
       nullif({{strip(cd_plano)}}, '') AS cd_produto, {{state(sg_uf)}} AS uf,
       nm_municipio AS municipio, de_faixa_etaria AS faixa_etaria, tp_sexo AS sexo,
       de_contratacao_plano AS tipo_contratacao,
       coalesce({{count(qt_beneficiario_ativo)}}, 0) AS qtd_beneficiarios
FROM raw_members
