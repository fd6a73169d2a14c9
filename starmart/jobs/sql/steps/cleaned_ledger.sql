-- Every balance, cleaned, with its natural key.
SELECT {{date(data)}} AS sk_data, {{insurer_key(reg_ans)}} AS registro_ans, cd_conta_contabil,
       descricao AS descricao_conta, {{account_group(descricao, false)}} AS grupo_conta,
       coalesce({{money(r.vl_saldo_inicial)}}, 0) AS vl_saldo_inicial,
       coalesce({{money(r.vl_saldo_final)}}, 0) AS vl_saldo_final,
       {{quarter_tag(sk_data)}} AS trimestre_ref
FROM raw_ledger r
