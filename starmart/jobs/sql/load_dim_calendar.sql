WITH days(sk_data) AS (
    SELECT DATE '2020-01-01' + n::INTEGER FROM range(DATE '2027-01-01' - DATE '2020-01-01') t(n)
    UNION SELECT sk_data FROM stored_members
    UNION SELECT sk_data FROM stored_ledger
)
SELECT sk_data, year(sk_data)::SMALLINT AS ano, ((month(sk_data) + 5) // 6)::SMALLINT AS semestre,
       quarter(sk_data)::SMALLINT AS trimestre, month(sk_data)::SMALLINT AS mes,
       {{month_name(mes)}} AS nome_mes, week(sk_data)::SMALLINT AS semana_ano,
       day(sk_data)::SMALLINT AS dia,
       ['Domingo', 'Segunda-feira', 'Terca-feira', 'Quarta-feira', 'Quinta-feira', 'Sexta-feira',
        'Sabado'][isodow(sk_data) % 7 + 1] AS dia_semana,
       isodow(sk_data) >= 6 AS is_fim_semana
FROM days
