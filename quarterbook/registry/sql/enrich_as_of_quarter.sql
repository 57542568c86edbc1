SELECT expense_id, line.registry_id, fiscal_year, fiscal_quarter, amount, snapshot_date, cnpj, legal_name, state_code
FROM (SELECT *, last_day(make_date(fiscal_year, fiscal_quarter * 3, 1)) AS closed_on FROM expenses) line
ASOF LEFT JOIN {{edition_entries}} entry ON line.registry_id = entry.registry_id AND closed_on >= snapshot_date
