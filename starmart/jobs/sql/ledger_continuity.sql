WITH accounts AS (
    SELECT registro_ans, cd_conta_contabil, 4 * ano + trimestre AS quarter_no,
           {{quarter_tag(sk_data)}} AS tag,
           sum(vl_saldo_inicial) AS opening, sum(vl_saldo_final) AS closing
    FROM {{insurer_ledger}}
    WHERE cd_conta_contabil <> ''
    GROUP BY ALL
), gaps AS (
    SELECT registro_ans, later.tag AS trimestre_ref, later.opening - earlier.closing AS gap
    FROM accounts later JOIN accounts earlier USING (registro_ans, cd_conta_contabil)
    WHERE later.quarter_no = earlier.quarter_no + 1
)
SELECT registro_ans, trimestre_ref, count(*) AS accounts, count(*) FILTER (gap <> 0) AS breaks,
       sum(gap)::DECIMAL(28, 2) AS net_gap, max(abs(gap))::DECIMAL(28, 2) AS largest_gap
FROM gaps
GROUP BY ALL
