SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS edition
FROM registry_snapshots GROUP BY snapshot_date
