SELECT (row_number() OVER (ORDER BY receita DESC, registro_ans))::INTEGER AS rank_no,
       * EXCLUDE (resultado)
FROM {{insurer_results}}
WHERE receita IS NOT NULL
QUALIFY rank_no <= 10
