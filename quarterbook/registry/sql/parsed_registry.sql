SELECT line_no, {{id_of_registry_text}} AS registry_id, digits AS cnpj, legal_name, modality, state_code,
       {{finding_of_digits}} = 'valid' AS cnpj_valid
FROM (SELECT *, regexp_replace(cnpj, '[^0-9]', '', 'g') AS digits FROM registry_rows)
