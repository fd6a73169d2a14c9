SELECT registro_ans, ano, trimestre,
       coalesce({{revenue()}}, 0) AS receita_eventos,
       coalesce({{expense()}}, 0) AS despesa_assistencial,
       sum(if(grupo_conta = 'RECEITA_FINANCEIRA', vl_saldo_final, 0))::DECIMAL(28, 2)
           AS receita_financeira,
       sum(if(grupo_conta = 'DESPESA_ADM', vl_saldo_final, 0))::DECIMAL(28, 2) AS despesa_adm,
       sum(if(
           grupo_conta IN
               ('RECEITA_EVENTOS', 'DESPESA_ASSISTENCIAL', 'RECEITA_FINANCEIRA', 'DESPESA_ADM'),
           0, vl_saldo_final
       ))::DECIMAL(28, 2) AS outros,
       sum(vl_saldo_inicial)::DECIMAL(28, 2) AS opening_total,
       sum(vl_saldo_final)::DECIMAL(28, 2) AS closing_total
FROM {{insurer_ledger}}
GROUP BY ALL
