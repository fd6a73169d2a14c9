WITH totals AS (
    SELECT ano, mes, uf, modalidade, nome_fantasia, registro_ans, {{members()}} AS total_vidas
    FROM {{insurer_members}}
    GROUP BY ALL
)
FROM {{shares_of(totals)}}
