WITH RECURSIVE holders AS (
    SELECT DISTINCT registry_id, CASE WHEN finding = 'valid' THEN left(cnpj, 8) END AS root
    FROM {{parsed_snapshots}} WHERE registry_id IS NOT NULL
),
reached (registry_id, origin) AS (
    SELECT DISTINCT registry_id, registry_id FROM holders
    UNION
    SELECT other.registry_id, origin
    FROM reached JOIN holders USING (registry_id) JOIN holders other USING (root)
    WHERE origin < other.registry_id
)
SELECT registry_id, group_id, count(*) OVER members AS group_size,
       coalesce(sum(spent) OVER members, 0)::DECIMAL(28,2) AS group_total
FROM (SELECT registry_id, min(origin) AS group_id FROM reached GROUP BY ALL)
LEFT JOIN (SELECT registry_id, sum(amount) AS spent FROM expenses GROUP BY ALL) USING (registry_id)
WINDOW members AS (PARTITION BY group_id)
