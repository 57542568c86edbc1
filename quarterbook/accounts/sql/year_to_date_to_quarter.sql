WITH closings AS (
    SELECT registry_id, account_code, fiscal_year, fiscal_quarter, sum(amount)::DECIMAL(28,2) AS closing_amount
    FROM {{latest_filing_lines}} WHERE registry_id IS NOT NULL AND account_code LIKE '4%' GROUP BY ALL
)
SELECT now.*, (now.closing_amount - if(now.fiscal_quarter = 1, 0, old.closing_amount))::DECIMAL(28,2) AS quarter_amount
FROM closings now
LEFT JOIN (SELECT * REPLACE (fiscal_quarter + 1 AS fiscal_quarter) FROM closings) old
USING (registry_id, account_code, fiscal_year, fiscal_quarter)
