SELECT entry_id, snapshot_date, {{id_of_registry_text}} AS registry_id, digits AS cnpj, legal_name, modality,
       state_code, {{finding_of_digits}} AS finding
FROM (SELECT *, regexp_replace(cnpj, '[^0-9]', '', 'g') AS digits FROM registry_snapshots)
