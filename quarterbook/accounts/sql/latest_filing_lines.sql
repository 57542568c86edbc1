SELECT DISTINCT * FROM {{parsed_ledger}}
QUALIFY registry_id IS NULL OR landed_at = max(landed_at) OVER (PARTITION BY registry_id, fiscal_year, fiscal_quarter)
