WITH lines AS (
    SELECT fiscal_year, fiscal_quarter, registry_id, registry_id || ';' || account_code AS account
    FROM {{parsed_ledger}} WHERE registry_id IS NOT NULL
)
SELECT DISTINCT fiscal_year, fiscal_quarter, count(*) OVER period AS row_count,
       count(DISTINCT registry_id) OVER period AS insurers, count(DISTINCT account) OVER period AS accounts,
       count(DISTINCT registry_id) OVER so_far AS insurers_to_date,
       count(DISTINCT account) OVER so_far AS accounts_to_date
FROM lines
WINDOW period AS (PARTITION BY fiscal_year, fiscal_quarter), so_far AS (ORDER BY fiscal_year, fiscal_quarter)
