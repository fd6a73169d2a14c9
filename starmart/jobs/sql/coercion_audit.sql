FROM {{readability(raw_insurers, data_registro_ans, date)}}
UNION ALL FROM {{readability(raw_plans, dt_registro_plano, date)}}
UNION ALL FROM {{readability(raw_members, id_cmpt_movel, month)}}
UNION ALL FROM {{readability(raw_members, qt_beneficiario_ativo, count)}}
UNION ALL FROM {{readability(raw_ledger, data, date)}}
UNION ALL FROM {{readability(raw_ledger, vl_saldo_inicial, money)}}
UNION ALL FROM {{readability(raw_ledger, vl_saldo_final, money)}}
