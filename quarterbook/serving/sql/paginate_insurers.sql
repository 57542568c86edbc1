SELECT registry_id, place // 10 + 1 AS page_no, (place % 10 + 1)::INT AS slot, count(*) OVER () AS total_count,
       cnpj, legal_name, modality, state_code
FROM (SELECT *, row_number() OVER (ORDER BY registry_id) - 1 AS place FROM insurers)
