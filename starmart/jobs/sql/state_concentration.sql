SELECT 'member' AS basis, uf, {{members()}} AS total_vidas FROM {{insurer_members}} GROUP BY uf
UNION ALL
SELECT 'insurer', uf_operadora, {{members()}} FROM {{insurer_members}} GROUP BY uf_operadora
