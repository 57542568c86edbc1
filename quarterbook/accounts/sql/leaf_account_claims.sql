WITH lines AS (
    SELECT DISTINCT *, (registry_id, source_file, fiscal_year, fiscal_quarter) AS filing
    FROM {{parsed_ledger}} WHERE registry_id IS NOT NULL
),
claims AS (
    SELECT *, NOT EXISTS (
        FROM (SELECT DISTINCT filing, account_code FROM lines) other
        WHERE other.filing = lines.filing AND other.account_code <> lines.account_code
          AND starts_with(other.account_code, lines.account_code)) AS is_leaf
    FROM lines WHERE is_claim
)
SELECT registry_id, source_file, fiscal_year, fiscal_quarter, count(*) AS claims_count,
       coalesce(sum(amount), 0)::DECIMAL(28,2) AS claims_total, count(*) FILTER (is_leaf) AS leaf_count,
       coalesce(sum(amount) FILTER (is_leaf), 0)::DECIMAL(28,2) AS leaf_total,
       (claims_total - leaf_total)::DECIMAL(28,2) AS overstated_amount
FROM claims GROUP BY registry_id, source_file, fiscal_year, fiscal_quarter
