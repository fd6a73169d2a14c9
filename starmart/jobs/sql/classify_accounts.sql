SELECT descricao, {{account_group(descricao, false)}} AS grupo_conta, count(*) AS row_count
FROM raw_ledger
GROUP BY descricao
