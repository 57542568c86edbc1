SELECT legal_name, state_code, fiscal_year, fiscal_quarter, sum(amount)::DECIMAL(28,2) AS quarter_total
FROM {{enrich_and_validate}} GROUP BY ALL
