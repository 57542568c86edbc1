SELECT registry_id, cnpj, legal_name, modality, {{cleaned_state_code}} AS state_code
FROM {{enrich_and_validate}}
QUALIFY row_number() OVER (PARTITION BY registry_id ORDER BY line_no, registry_line_no) = 1
