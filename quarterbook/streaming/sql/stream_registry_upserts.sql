SELECT registry_id, cnpj, legal_name, modality, state_code, min(snapshot_date) OVER insurer AS first_seen,
       snapshot_date AS last_seen, count(*) OVER insurer AS entry_count
FROM {{parsed_snapshots}} WHERE registry_id IS NOT NULL
WINDOW insurer AS (PARTITION BY registry_id)
QUALIFY row_number() OVER (insurer ORDER BY snapshot_date DESC, entry_id) = 1
