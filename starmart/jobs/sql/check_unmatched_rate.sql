WITH registered AS (
    SELECT DISTINCT registro_ans, true AS known FROM {{cleaned_insurers}}
), facts AS (
    SELECT 'beneficiarios' AS source_name, strftime(sk_data, '%Y-%m') AS period, registro_ans
    FROM {{cleaned_members}}
    UNION ALL
    SELECT 'financeiro', {{quarter_tag(sk_data)}}, registro_ans FROM {{cleaned_ledger}}
)
SELECT source_name, if(grouping(period) = 1, 'all', coalesce(period, 'unreadable')) AS period_label,
       count(*) AS row_count, count(*) - count(known) AS unmatched,
       {{percent(unmatched, row_count)}} AS unmatched_pct,
       if({{above(unmatched, row_count, 5)}}, 'fail', 'pass') AS status
FROM facts LEFT JOIN registered USING (registro_ans)
GROUP BY source_name, ROLLUP (period)
