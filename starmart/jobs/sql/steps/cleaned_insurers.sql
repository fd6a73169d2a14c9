-- Every registry row, cleaned.
SELECT row_no, {{insurer_key(registro_operadora)}} AS registro_ans,
       CASE WHEN lower({{strip(r.nome_fantasia)}}) <> 'nan' THEN {{strip(r.nome_fantasia)}} END
           AS nome_fantasia,
       {{strip(r.razao_social)}} AS razao_social, {{strip(r.modalidade)}} AS modalidade,
       {{state(r.uf)}} AS uf, cidade AS municipio, cnpj,
       {{date(data_registro_ans)}} AS data_registro
FROM raw_insurers r
