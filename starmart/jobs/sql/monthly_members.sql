SELECT year(sk_data)::INTEGER AS ano, month(sk_data)::INTEGER AS mes, {{members()}} AS total_vidas
FROM stored_members
GROUP BY ALL
