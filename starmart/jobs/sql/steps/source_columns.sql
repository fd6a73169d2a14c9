-- The text columns of each source, whether a file must have them, and what they feed.
FROM (VALUES
    ('operadoras', 'registro_operadora', 'required', 'registro_ans'),
    ('operadoras', 'cnpj', 'optional', 'cnpj'),
    ('operadoras', 'razao_social', 'required', 'razao_social'),
    ('operadoras', 'nome_fantasia', 'required', 'nome_fantasia'),
    ('operadoras', 'modalidade', 'required', 'modalidade'),
    ('operadoras', 'cidade', 'optional', 'municipio'),
    ('operadoras', 'uf', 'required', 'uf'),
    ('operadoras', 'data_registro_ans', 'required', 'data_registro'),
    ('produtos', 'registro_operadora', 'required', 'registro_ans'),
    ('produtos', 'cd_plano', 'required', 'cd_produto'),
    ('produtos', 'nm_plano', 'optional', 'nome_plano'),
    ('produtos', 'sgmt_assistencial', 'optional', 'segmentacao'),
    ('produtos', 'gr_contratacao', 'optional', 'tipo_contratacao'),
    ('produtos', 'abrangencia_cobertura', 'optional', 'abrangencia'),
    ('produtos', 'fator_moderador', 'optional', 'coparticipacao'),
    ('produtos', 'dt_registro_plano', 'optional', 'dt_registro_produto'),
    ('produtos', 'situacao_plano', 'optional', 'situacao_produto'),
    ('beneficiarios', 'id_cmpt_movel', 'required', 'sk_data'),
    ('beneficiarios', 'cd_operadora', 'required', 'sk_operadora'),
    ('beneficiarios', 'sg_uf', 'required', 'uf'),
    ('beneficiarios', 'nm_municipio', 'optional', 'municipio'),
    ('beneficiarios', 'tp_sexo', 'optional', 'sexo'),
    ('beneficiarios', 'de_faixa_etaria', 'optional', 'faixa_etaria'),
    ('beneficiarios', 'de_contratacao_plano', 'optional', 'tipo_contratacao'),
    ('beneficiarios', 'cd_plano', 'required', 'sk_produto'),
    ('beneficiarios', 'qt_beneficiario_ativo', 'required', 'qtd_beneficiarios'),
    ('beneficiarios', 'qt_beneficiario_aderido', 'optional', NULL),
    ('beneficiarios', 'qt_beneficiario_cancelado', 'optional', NULL),
    ('financeiro', 'data', 'required', 'sk_data'),
    ('financeiro', 'reg_ans', 'required', 'sk_operadora'),
    ('financeiro', 'cd_conta_contabil', 'optional', 'cd_conta_contabil'),
    ('financeiro', 'descricao', 'required', 'descricao_conta'),
    ('financeiro', 'vl_saldo_inicial', 'required', 'vl_saldo_inicial'),
    ('financeiro', 'vl_saldo_final', 'required', 'vl_saldo_final')
) layout(source_name, column_name, need, stored_column)
