SELECT {{percent(despesa, receita)}} AS sinistralidade_pct, 0 AS minimo, 150 AS maximo, 90 AS alvo
FROM (SELECT {{revenue()}} AS receita, {{expense()}} AS despesa FROM stored_ledger)
