(sum(qtd_beneficiarios) FILTER (registro_ans = '084217'))::BIGINT
