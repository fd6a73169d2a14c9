WITH compared AS (
    SELECT registro_ans, cd_produto, sk_produto, is_fit,
           concat_ws(
               ',', {{if_changed(nome_plano)}}, {{if_changed(segmentacao)}},
               {{if_changed(tipo_contratacao)}}, {{if_changed(abrangencia)}},
               {{if_changed(coparticipacao)}}, {{if_changed(dt_registro_produto)}},
               {{if_changed(situacao_produto)}}
           ) AS changes
    FROM (SELECT *, {{plan_fits()}} AS is_fit FROM {{dim_plan}}) b
    FULL JOIN stored_plans s USING (registro_ans, cd_produto)
)
SELECT registro_ans, cd_produto, sk_produto,
       CASE WHEN is_fit IS NULL THEN 'absent' WHEN NOT is_fit THEN 'unfit'
            WHEN sk_produto IS NULL THEN 'insert' WHEN changes <> '' THEN 'update'
            ELSE 'same' END AS change_kind,
       CASE change_kind WHEN 'update' THEN changes END AS changed_columns
FROM compared
