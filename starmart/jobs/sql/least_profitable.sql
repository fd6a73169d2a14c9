SELECT (row_number() OVER (ORDER BY resultado, registro_ans))::INTEGER AS rank_no,
       * EXCLUDE (sinistralidade_pct)
FROM {{insurer_results}}
WHERE resultado IS NOT NULL
QUALIFY rank_no <= 10
