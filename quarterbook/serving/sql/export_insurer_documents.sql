SELECT registry_id, (count(quarter_index) OVER (PARTITION BY registry_id ORDER BY quarter_index DESC))::INT AS entry_no,
       cnpj, legal_name, fiscal_year, fiscal_quarter, line_count, total_amount
FROM insurers LEFT JOIN {{insurer_quarter_totals}} USING (registry_id)
