SELECT nullif(cnpj, '') AS cnpj, nullif(legal_name, '') AS legal_name, nullif(period_label, '') AS period_label,
       fiscal_year, amount, registry_id
FROM {{parsed_staged}}
