SELECT line_no, registry_line_no, cnpj, legal_name,
       if(cnpj IN ('N/D', ''), legal_name, first(legal_name) OVER (company ORDER BY line_no, registry_line_no))
           AS canonical_name,
       cnpj NOT IN ('N/D', '') AND count(DISTINCT legal_name) OVER company > 1 AS name_conflict
FROM {{enrich_and_validate}} WINDOW company AS (PARTITION BY cnpj)
