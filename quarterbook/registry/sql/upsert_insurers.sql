WITH listed AS (SELECT * REPLACE ({{cleaned_state_code}} AS state_code) FROM {{first_registry_rows}})
SELECT registry_id,
       coalesce(new.cnpj, old.cnpj) AS cnpj, coalesce(new.legal_name, old.legal_name) AS legal_name,
       coalesce(new.modality, old.modality) AS modality, coalesce(new.state_code, old.state_code) AS state_code,
       CASE WHEN new.line_no IS NULL THEN 'retained'
            WHEN [coalesce(new.cnpj, old.cnpj), coalesce(new.legal_name, old.legal_name),
                  coalesce(new.modality, old.modality), coalesce(new.state_code, old.state_code)]
                 IS DISTINCT FROM [old.cnpj, old.legal_name, old.modality, old.state_code] THEN 'updated'
            ELSE 'unchanged' END AS merge_action
FROM insurers old LEFT JOIN listed new USING (registry_id)
UNION ALL
SELECT registry_id, coalesce(cnpj, 'N/D'), coalesce(legal_name, 'Reg. ANS ' || registry_id),
       coalesce(modality, 'N/D'), state_code, 'inserted'
FROM listed WHERE registry_id NOT IN (SELECT registry_id FROM insurers)
