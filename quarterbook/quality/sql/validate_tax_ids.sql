SELECT entry_id, cnpj AS cnpj_digits, finding = 'valid' AS cnpj_valid, finding FROM {{parsed_snapshots}}
