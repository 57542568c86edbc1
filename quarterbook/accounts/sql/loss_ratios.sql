WITH readable AS (
    SELECT * FROM {{latest_filing_lines}}
    WHERE registry_id IS NOT NULL AND amount IS NOT NULL AND left(account_code, 2) IN ('31', '41')
), top_lines AS (
    SELECT * FROM readable line
    WHERE NOT EXISTS (
        FROM (SELECT DISTINCT registry_id, fiscal_year, fiscal_quarter, account_code FROM readable) above
        WHERE above.registry_id = line.registry_id AND above.fiscal_year = line.fiscal_year
          AND above.fiscal_quarter = line.fiscal_quarter AND above.account_code <> line.account_code
          AND starts_with(line.account_code, above.account_code))
), totals AS (
    SELECT registry_id, fiscal_year, fiscal_quarter,
           (sum(amount) FILTER (WHERE account_code LIKE '31%'))::DECIMAL(28, 2) AS revenue_amount,
           (sum(amount) FILTER (WHERE account_code LIKE '41%'))::DECIMAL(28, 2) AS claims_amount
    FROM top_lines GROUP BY ALL
)
SELECT *, CASE WHEN revenue_amount > 0 THEN claims_amount::DOUBLE / revenue_amount::DOUBLE END AS loss_ratio
FROM totals
