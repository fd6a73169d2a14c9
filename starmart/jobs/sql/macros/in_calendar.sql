$1 BETWEEN DATE '2020-01-01' AND DATE '2026-12-31'
