SELECT coalesce(state_code, 'N/D') AS state_code, fiscal_year, fiscal_quarter, count(*) AS line_count,
       coalesce(sum(amount), 0)::DECIMAL(28,2) AS total_amount,
       count(*) FILTER (cnpj_valid IS NOT TRUE) AS invalid_cnpj_count
FROM {{parsed_staged}} LEFT JOIN {{first_registry_rows}} USING (registry_id)
WHERE registry_id IS NOT NULL GROUP BY ALL
