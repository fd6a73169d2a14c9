-- The cleaned, fitting head counts of all member files with a sound header.
FROM (
    SELECT delivered_at, {{month(period)}} AS sk_data, {{insurer_key(insurer)}} AS registro_ans,
           {{state(sg_uf)}} AS uf, municipio, faixa_etaria, sexo, tipo_contratacao,
           coalesce({{count(active)}}, 0) AS qtd_beneficiarios
    FROM (
        SELECT delivered_at, {{field('id_cmpt_movel')}} AS period,
               {{field('cd_operadora')}} AS insurer, {{field('sg_uf')}} AS sg_uf,
               {{field('nm_municipio')}} AS municipio, {{field('de_faixa_etaria')}} AS faixa_etaria,
               {{field('tp_sexo')}} AS sexo, {{field('de_contratacao_plano')}} AS tipo_contratacao,
               {{field('qt_beneficiario_ativo')}} AS active
        FROM {{judged_lines}}
        WHERE source_name = 'beneficiarios' AND reason IS NULL
    )
)
WHERE {{member_fits()}}
