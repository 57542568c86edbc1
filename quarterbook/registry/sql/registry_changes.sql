WITH entries AS {{edition_entries}},
pairs AS (
    SELECT coalesce(new.registry_id, old.registry_id) AS registry_id, editions.snapshot_date, old, new,
           old.edition IS NOT NULL AS in_old, new.edition IS NOT NULL AS in_new
    FROM entries old
    FULL JOIN entries new ON new.registry_id = old.registry_id AND new.edition = old.edition + 1
    JOIN {{editions}} editions ON editions.edition = coalesce(new.edition, old.edition + 1)
    WHERE editions.edition > 1
)
SELECT registry_id, snapshot_date, if(in_new, 'added', 'removed') AS change_kind, NULL AS old_value, NULL AS new_value
FROM pairs WHERE in_old <> in_new
UNION ALL
SELECT * FROM (
    SELECT registry_id, snapshot_date, unnest(['cnpj', 'legal_name', 'modality', 'state_code']),
           unnest([old.cnpj, old.legal_name, old.modality, old.state_code]) AS old_value,
           unnest([new.cnpj, new.legal_name, new.modality, new.state_code]) AS new_value
    FROM pairs WHERE in_old AND in_new
) WHERE old_value IS DISTINCT FROM new_value
