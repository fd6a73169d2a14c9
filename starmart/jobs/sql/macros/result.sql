CASE WHEN receita IS NOT NULL OR despesa IS NOT NULL
     THEN (coalesce(receita, 0) - coalesce(despesa, 0))::DECIMAL(28, 2) END
