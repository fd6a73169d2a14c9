WITH results AS (
    SELECT registro_ans, nome_operadora, modalidade, uf_operadora, {{revenue()}} AS receita,
           coalesce({{expense()}}, 0) AS despesa, {{result()}} AS resultado
    FROM {{insurer_ledger}} GROUP BY ALL HAVING receita > 0
)
SELECT *, rank() OVER (ORDER BY -resultado, registro_ans) AS rank_lucrativo,
       rank() OVER (ORDER BY resultado, registro_ans) AS rank_prejuizo,
       if(rank_lucrativo <= 10, 'Top 10 Lucrativas', 'Top 10 Prejuízo') AS categoria,
       {{highlight('Outras')}} AS destaque
FROM results
QUALIFY least(rank_lucrativo, rank_prejuizo) <= 10
