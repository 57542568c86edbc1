SELECT line_id, registry_id, 'N/D' AS cnpj, coalesce('Reg. ANS ' || registry_id, 'Desconhecida') AS legal_name,
       period_label, fiscal_year, fiscal_quarter, amount
FROM {{parsed_ledger}} WHERE is_claim
