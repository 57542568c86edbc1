SELECT line_no,
       concat(fiscal_year, fiscal_quarter, '-', printf(if(line_no < 0, '%d', '%019d'), line_no)) AS expense_id,
       registry_id, period_label, fiscal_year, fiscal_quarter, amount, insurer.* EXCLUDE (registry_id)
FROM {{parsed_staged}} JOIN {{build_insurer_dimension}} insurer USING (registry_id)
