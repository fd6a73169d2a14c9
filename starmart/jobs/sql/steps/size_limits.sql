-- The most code points, or whole digits, of each stored text and money column.
SELECT table_name, unnest(map_keys(limits)) AS column_name, unnest(map_values(limits)) AS size_limit
FROM (VALUES
    ('dim_calendario', MAP {'nome_mes': 20, 'dia_semana': 15}),
    ('dim_operadora', MAP {
        'registro_ans': 10, 'nome_fantasia': 200, 'razao_social': 200, 'modalidade': 100, 'uf': 2,
        'municipio': 120, 'cnpj': 18, 'situacao': 80
    }),
    ('dim_produto', MAP {
        'registro_ans': 10, 'cd_produto': 30, 'nome_plano': 300, 'segmentacao': 100,
        'tipo_contratacao': 80, 'abrangencia': 80, 'cobertura_acidente': 20, 'coparticipacao': 5,
        'situacao_produto': 60
    }),
    ('fact_beneficiarios', MAP {
        'uf': 2, 'municipio': 120, 'faixa_etaria': 30, 'sexo': 1, 'tipo_contratacao': 80
    }),
    ('fact_financeiro', MAP {
        'cd_conta_contabil': 30, 'descricao_conta': 300, 'grupo_conta': 100, 'vl_saldo_inicial': 16,
        'vl_saldo_final': 16, 'trimestre_ref': 6
    })
) declared(table_name, limits)
