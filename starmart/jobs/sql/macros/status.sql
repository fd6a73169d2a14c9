CASE WHEN {{above(despesa, receita, 90)}} THEN 'CRÍTICO'
     WHEN {{above(despesa, receita, 75)}} THEN 'ATENÇÃO' ELSE 'OK' END
