-- The keywords of each account group, in order; the second argument adds the accented plurals.
CASE WHEN regexp_matches(upper($1), 'CONTRAPRESTACAO|CONTRAPRESTAÇÃO|MENSALIDADE|RECEITA DE PLANO|RECEITAS DE PLANO|RECEITAS ASSISTENCIAIS|PREMIO|PRÊMIO')
          OR $2 AND contains(upper($1), 'CONTRAPRESTAÇÕES')
     THEN 'RECEITA_EVENTOS'
     WHEN regexp_matches(upper($1), 'EVENTOS INDENIZADOS|SINISTROS|ASSISTENCIA A SAUDE|ASSISTÊNCIA À SAÚDE|DESPESAS ASSISTENCIAIS|INTERNACAO|INTERNAÇÃO|CONSULTA|EXAME|PROCEDIMENTO')
          OR $2 AND contains(upper($1), 'INTERNAÇÕES')
     THEN 'DESPESA_ASSISTENCIAL'
     WHEN regexp_matches(upper($1), 'RECEITAS FINANCEIRAS|APLICACOES FINANCEIRAS|RENDA FIXA')
          OR $2 AND contains(upper($1), 'APLICAÇÕES FINANCEIRAS')
     THEN 'RECEITA_FINANCEIRA'
     WHEN regexp_matches(upper($1), 'DESPESAS ADMINISTRATIVAS|ADMINISTRATIVAS|PESSOAL')
     THEN 'DESPESA_ADM'
     ELSE 'OUTROS' END
