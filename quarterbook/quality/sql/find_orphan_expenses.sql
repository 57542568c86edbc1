SELECT expense_id, registry_id, fiscal_year, fiscal_quarter, amount
FROM expenses ANTI JOIN insurers USING (registry_id) WHERE registry_id IS NOT NULL
