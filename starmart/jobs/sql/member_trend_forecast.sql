WITH points AS (
    SELECT registro_ans, uf, make_date(ano, mes, 1) AS month, {{members()}} AS total
    FROM {{insurer_members}} GROUP BY ALL
), timed AS (
    SELECT *, (max(month) OVER () + INTERVAL 1 MONTH)::DATE AS forecast_month,
           date_diff('month', forecast_month, month) AS x
    FROM points
), fitted AS (
    SELECT registro_ans, uf, count(*)::INTEGER AS months, regr_slope(total, x) AS slope,
           forecast_month, regr_intercept(total, x) AS forecast
    FROM timed GROUP BY ALL HAVING months >= 3
)
SELECT * REPLACE (
    if(abs(slope) < 1e-9, 0, slope) AS slope, if(abs(forecast) < 1e-9, 0, forecast) AS forecast
)
FROM fitted
