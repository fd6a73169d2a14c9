SELECT * EXCLUDE (row_no) FROM {{cleaned_insurers}}
WHERE registro_ans IS NOT NULL
QUALIFY row_no = max(row_no) OVER (PARTITION BY registro_ans)
