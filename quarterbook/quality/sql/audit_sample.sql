WITH lines AS (
    SELECT *, sum(amount) OVER period AS whole, 200 * sum(amount) OVER (period ORDER BY expense_id) AS reach
    FROM expenses WHERE amount > 0 WINDOW period AS (PARTITION BY fiscal_year, fiscal_quarter)
),
points AS (
    SELECT fiscal_year, fiscal_quarter, whole * (2 * unnest(generate_series(1, 100)) - 1) AS point
    FROM (SELECT DISTINCT fiscal_year, fiscal_quarter, whole FROM lines)
)
SELECT expense_id, registry_id, lines.fiscal_year, lines.fiscal_quarter, amount, count(*)::INT AS hit_count,
       sum(whole) / 100 AS represented_amount
FROM points ASOF JOIN lines
  ON points.fiscal_year = lines.fiscal_year AND points.fiscal_quarter = lines.fiscal_quarter AND point <= reach
GROUP BY ALL
