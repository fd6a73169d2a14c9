WITH counts AS (
    SELECT {{insurer_key(cd_operadora)}} AS registro_ans, {{month(id_cmpt_movel)}} AS sk_data,
           {{count(qt_beneficiario_ativo)}} AS present, {{count(qt_beneficiario_aderido)}} AS came,
           {{count(qt_beneficiario_cancelado)}} AS went
    FROM raw_members
), totals AS (
    SELECT registro_ans, sk_data, sum(present)::BIGINT AS members, sum(came)::BIGINT AS joined,
           sum(went)::BIGINT AS cancelled
    FROM counts
    WHERE registro_ans IS NOT NULL AND sk_data IS NOT NULL
    GROUP BY ALL
)
SELECT later.*, earlier.members AS previous_members,
       {{rounded_percent(later.cancelled, earlier.members)}} AS churn_pct,
       (later.members - earlier.members) - (later.joined - later.cancelled) AS unexplained
FROM totals later LEFT JOIN totals earlier
    ON later.registro_ans = earlier.registro_ans
   AND later.sk_data = earlier.sk_data + INTERVAL 1 MONTH
