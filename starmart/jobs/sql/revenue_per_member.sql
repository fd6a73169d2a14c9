SELECT registro_ans, ano, quarter(sk_data)::INTEGER AS trimestre, {{members()}} AS member_months,
       {{revenue()}} AS receita, {{expense()}} AS despesa,
       CASE WHEN member_months > 0 THEN receita::DOUBLE / member_months END AS receita_per_member,
       CASE WHEN member_months > 0 THEN despesa::DOUBLE / member_months END AS despesa_per_member
FROM (FROM {{insurer_members}} UNION ALL BY NAME FROM {{insurer_ledger}})
GROUP BY registro_ans, ano, quarter(sk_data)
