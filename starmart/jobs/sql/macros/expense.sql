(sum(vl_saldo_final) FILTER (grupo_conta = 'DESPESA_ASSISTENCIAL'))::DECIMAL(28, 2)
