SELECT {{revenue()}} AS receita, {{expense()}} AS despesa, {{result()}} AS resultado,
       {{percent(despesa, receita)}} AS sinistralidade_pct, {{status()}} AS status,
       {{colour()}} AS cor
FROM {{insurer_ledger}}
WHERE registro_ans = '084217'
