SELECT cnpj, registry_id, legal_name, modality, state_code, request_count,
       count(registry_id) OVER (PARTITION BY cnpj) AS match_count,
       CASE match_count WHEN 0 THEN 'not_found' WHEN 1 THEN 'found' ELSE 'ambiguous' END AS outcome
FROM (
    SELECT cnpj, count(*) AS request_count FROM api_requests WHERE endpoint = 'detail' AND cnpj IS NOT NULL GROUP BY ALL
)
LEFT JOIN insurers USING (cnpj)
