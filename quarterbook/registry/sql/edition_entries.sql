SELECT * FROM (SELECT *, dense_rank() OVER (ORDER BY snapshot_date) AS edition FROM {{parsed_snapshots}})
WHERE registry_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY registry_id, snapshot_date ORDER BY entry_id) = 1
