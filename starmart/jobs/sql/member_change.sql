WITH totals AS (
    SELECT registro_ans, sk_data, {{members()}} AS reported FROM {{insurer_members}} GROUP BY ALL
), grid AS (
    SELECT registro_ans, unnest((SELECT list(DISTINCT sk_data) FROM totals)) AS sk_data
    FROM (SELECT DISTINCT registro_ans FROM totals)
)
SELECT registro_ans, sk_data, coalesce(reported, 0) AS total_vidas,
       lag(total_vidas) OVER (PARTITION BY registro_ans ORDER BY sk_data) AS previous_vidas,
       total_vidas - previous_vidas AS change_vidas
FROM grid LEFT JOIN totals USING (registro_ans, sk_data)
