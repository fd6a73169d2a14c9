FROM {{fact_ledger}} WHERE {{ledger_fits()}}
