-- Half away from zero in whole numbers, because DuckDB divides decimals as doubles.
((sign($1) * sign($2)
  * ((20000 * abs(100 * $1)::HUGEINT + abs(100 * $2)::HUGEINT)
     // nullif(2 * abs(100 * $2)::HUGEINT, 0)))::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 2)
