SELECT cnpj, expense_id, registry_id, fiscal_year, fiscal_quarter, period_label, amount,
       row_number() OVER (PARTITION BY cnpj ORDER BY fiscal_year DESC, fiscal_quarter DESC, expense_id) AS history_no
FROM expenses JOIN insurers USING (registry_id)
WHERE cnpj IN (SELECT cnpj FROM api_requests WHERE endpoint = 'history')
