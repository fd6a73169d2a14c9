WITH loaded AS (
    SELECT delivered_at FROM {{delivered_files}}
    GROUP BY ALL HAVING bool_and(header_ok) AND count(DISTINCT source_name) = 4
), records AS (
    SELECT *, {{field('registro_operadora')}} AS owner, {{field('reg_ans')}} AS filer
    FROM {{judged_lines}} SEMI JOIN loaded USING (delivered_at)
    WHERE reason IS NULL
), insurers AS (
    FROM (
        SELECT delivered_at, {{insurer_key(owner)}} AS registro_ans,
               {{strip(trade)}} AS nome_fantasia, {{strip(legal)}} AS razao_social,
               {{strip(kind)}} AS modalidade, {{state(home)}} AS uf, municipio, cnpj
        FROM (
            SELECT *, {{field('nome_fantasia')}} AS trade, {{field('razao_social')}} AS legal,
                   {{field('modalidade')}} AS kind, {{field('uf')}} AS home,
                   {{field('cidade')}} AS municipio, {{field('cnpj')}} AS cnpj
            FROM records WHERE source_name = 'operadoras'
        )
        QUALIFY 1 = row_number() OVER (
            PARTITION BY delivered_at, registro_ans ORDER BY file_name DESC, line_no DESC
        )
    )
    WHERE registro_ans IS NOT NULL AND {{insurer_fits()}}
), plans AS (
    FROM (
        SELECT delivered_at, {{insurer_key(owner)}} AS registro_ans,
               nullif({{strip(code)}}, '') AS cd_produto, {{field('nm_plano')}} AS nome_plano,
               {{field('sgmt_assistencial')}} AS segmentacao,
               {{field('gr_contratacao')}} AS tipo_contratacao,
               {{field('abrangencia_cobertura')}} AS abrangencia, NULL::VARCHAR AS coparticipacao,
               {{field('situacao_plano')}} AS situacao_produto
        FROM (SELECT *, {{field('cd_plano')}} AS code FROM records WHERE source_name = 'produtos')
        QUALIFY 1 = row_number() OVER (
            PARTITION BY delivered_at, registro_ans, cd_produto
            ORDER BY file_name DESC, line_no DESC
        )
    )
    WHERE registro_ans IS NOT NULL AND cd_produto IS NOT NULL AND {{plan_fits()}}
), head_counts AS (
    FROM {{delivered_members}} SEMI JOIN insurers USING (delivered_at, registro_ans)
    QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY sk_data)
), balances AS (
    FROM (
        SELECT delivered_at, {{insurer_key(filer)}} AS registro_ans, {{date(day)}} AS sk_data,
               {{quarter_tag(sk_data)}} AS trimestre_ref,
               {{field('cd_conta_contabil')}} AS cd_conta_contabil,
               {{field('descricao')}} AS descricao_conta,
               coalesce({{money(opening)}}, 0) AS vl_saldo_inicial,
               coalesce({{money(closing)}}, 0) AS vl_saldo_final
        FROM (
            SELECT *, {{field('data')}} AS day, {{field('vl_saldo_inicial')}} AS opening,
                   {{field('vl_saldo_final')}} AS closing
            FROM records WHERE source_name = 'financeiro'
        )
    ) SEMI JOIN insurers USING (delivered_at, registro_ans)
    WHERE {{ledger_fits()}}
    QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY trimestre_ref)
), first_seen AS (
    SELECT 'dim_operadora' AS table_name, min(delivered_at) AS dt_carga
    FROM insurers GROUP BY registro_ans
    UNION ALL
    SELECT 'dim_produto', min(delivered_at) FROM plans GROUP BY registro_ans, cd_produto
)
SELECT table_name, 'all' AS period_label, dt_carga, count(*) AS row_count,
       NULL::BIGINT AS members, NULL::DECIMAL(28, 2) AS closing_total
FROM first_seen GROUP BY table_name, dt_carga
UNION ALL
SELECT 'fact_beneficiarios', sk_data::VARCHAR, delivered_at, count(*), {{members()}}, NULL
FROM head_counts GROUP BY sk_data, delivered_at
UNION ALL
SELECT 'fact_financeiro', trimestre_ref, delivered_at, count(*), NULL,
       sum(vl_saldo_final)::DECIMAL(28, 2)
FROM balances GROUP BY trimestre_ref, delivered_at
