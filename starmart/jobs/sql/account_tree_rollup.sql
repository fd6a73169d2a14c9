WITH accounts AS (
    SELECT sk_operadora, sk_data, cd_conta_contabil AS code,
           sum(vl_saldo_final)::DECIMAL(28, 2) AS balance
    FROM stored_ledger WHERE cd_conta_contabil <> '' GROUP BY ALL
), lineage AS (
    SELECT below.*, above.code AS ancestor
    FROM accounts below JOIN accounts above USING (sk_operadora, sk_data)
    WHERE starts_with(below.code, above.code)
), placed AS (
    SELECT sk_operadora, sk_data, code, balance,
           arg_max(ancestor, length(ancestor)) FILTER (ancestor <> code) AS parent_code,
           arg_min(ancestor, length(ancestor)) AS root_code, (count(*) - 1)::INTEGER AS depth
    FROM lineage GROUP BY ALL
), kinds AS (
    SELECT sk_operadora, sk_data, ancestor AS code, count(*) = 1 AS is_leaf
    FROM lineage GROUP BY ALL
), leaf_totals AS (
    SELECT sk_operadora, sk_data, ancestor AS code, sum(balance)::DECIMAL(28, 2) AS leaf_total
    FROM lineage JOIN kinds USING (sk_operadora, sk_data, code)
    WHERE is_leaf GROUP BY sk_operadora, sk_data, ancestor
)
SELECT sk_operadora, sk_data, code AS cd_conta_contabil, parent_code, root_code, depth, is_leaf,
       balance, leaf_total, (balance - leaf_total)::DECIMAL(28, 2) AS gap
FROM placed
JOIN kinds USING (sk_operadora, sk_data, code)
JOIN leaf_totals USING (sk_operadora, sk_data, code)
