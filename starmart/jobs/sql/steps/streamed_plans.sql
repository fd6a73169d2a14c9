-- The plan dimension once each plan's last fitting row has been applied.
WITH winners AS (
    SELECT * EXCLUDE (row_no) FROM {{cleaned_plans}}
    WHERE registro_ans IS NOT NULL AND cd_produto IS NOT NULL AND {{plan_fits()}}
    QUALIFY row_no = max(row_no) OVER (PARTITION BY registro_ans, cd_produto)
)
FROM {{plans_merged_with(winners)}}
