SELECT line.line_no, entry.line_no AS registry_line_no, registry_id, coalesce(entry.cnpj, 'N/D') AS cnpj,
       coalesce(entry.legal_name, line.legal_name) AS legal_name, coalesce(modality, 'N/D') AS modality,
       coalesce(state_code, 'N/D') AS state_code, period_label, fiscal_year, fiscal_quarter,
       coalesce(amount, 0) AS amount, coalesce(cnpj_valid, false) AS cnpj_valid
FROM {{parsed_staged}} line LEFT JOIN {{parsed_registry}} entry USING (registry_id)
WHERE registry_id IS NOT NULL
