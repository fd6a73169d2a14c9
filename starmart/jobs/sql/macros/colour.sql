CASE status WHEN 'CRÍTICO' THEN '#E74C3C' WHEN 'ATENÇÃO' THEN '#F39C12' ELSE '#27AE60' END
