SELECT DISTINCT line_id, registry_id, period_label, fiscal_year, fiscal_quarter, amount
FROM {{parsed_ledger}} WHERE is_claim
