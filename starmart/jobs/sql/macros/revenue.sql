(sum(vl_saldo_final) FILTER (grupo_conta = 'RECEITA_EVENTOS'))::DECIMAL(28, 2)
