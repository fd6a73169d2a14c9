SELECT trimestre_ref, grupo_conta AS old_group,
       {{account_group(descricao_conta, true)}} AS new_group,
       count(*) AS row_count, sum(vl_saldo_final)::DECIMAL(28, 2) AS closing_total
FROM stored_ledger
GROUP BY ALL
