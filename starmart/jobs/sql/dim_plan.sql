SELECT * EXCLUDE (row_no) FROM {{cleaned_plans}}
WHERE registro_ans IS NOT NULL AND cd_produto IS NOT NULL
QUALIFY row_no = max(row_no) OVER (PARTITION BY registro_ans, cd_produto)
