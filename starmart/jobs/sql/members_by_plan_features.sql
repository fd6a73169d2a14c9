WITH groups AS (
    SELECT sk_data, p.sk_produto IS NOT NULL AS plan_known,
           segmentacao, abrangencia, coparticipacao,
           count(DISTINCT p.sk_produto) AS plans, {{members()}} AS total_vidas
    FROM stored_members LEFT JOIN stored_plans p USING (sk_produto)
    GROUP BY ALL
), months AS (
    SELECT sk_data, {{members()}} AS market FROM stored_members GROUP BY ALL
)
SELECT groups.*, {{rounded_percent(total_vidas, market)}} AS share_pct
FROM groups JOIN months USING (sk_data)
