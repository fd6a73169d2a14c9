SELECT file_name, line_no, {{field('data')}} AS data, {{field('reg_ans')}} AS reg_ans,
       {{field('cd_conta_contabil')}} AS cd_conta_contabil, {{field('descricao')}} AS descricao,
       {{field('vl_saldo_inicial')}} AS vl_saldo_inicial,
       {{field('vl_saldo_final')}} AS vl_saldo_final
FROM {{judged_lines}}
WHERE source_name = 'financeiro' AND reason IS NULL
