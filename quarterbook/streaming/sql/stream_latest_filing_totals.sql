SELECT registry_id, fiscal_year, fiscal_quarter, max(age) AS filing_count,
       count(*) FILTER (is_claim AND age = 1) AS claims_count,
       coalesce(sum(amount) FILTER (is_claim AND age = 1), 0)::DECIMAL(28,2) AS claims_total
FROM (
    SELECT DISTINCT *,
           dense_rank() OVER (PARTITION BY registry_id, fiscal_year, fiscal_quarter ORDER BY landed_at DESC) AS age
    FROM {{parsed_ledger}} WHERE registry_id IS NOT NULL
)
GROUP BY ALL
