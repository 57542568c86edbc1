WITH runs AS (
    SELECT registry_id, cnpj, legal_name, modality, state_code, min(snapshot_date) AS valid_from, max(edition) AS last
    FROM (
        SELECT *, edition - row_number() OVER (
            PARTITION BY registry_id, cnpj, legal_name, modality, state_code ORDER BY edition) AS run
        FROM {{edition_entries}}
    )
    GROUP BY registry_id, cnpj, legal_name, modality, state_code, run
)
SELECT registry_id, (row_number() OVER (PARTITION BY registry_id ORDER BY valid_from))::INT AS version_no,
       cnpj, legal_name, modality, state_code, valid_from, snapshot_date AS valid_to, valid_to IS NULL AS is_current
FROM runs LEFT JOIN {{editions}} ON edition = last + 1
