WITH old AS (SELECT registry_id, fiscal_year, fiscal_quarter, amount FROM expenses WHERE registry_id IS NOT NULL),
new AS (SELECT registry_id, fiscal_year, fiscal_quarter, amount FROM {{parsed_staged}} WHERE registry_id IS NOT NULL),
lines AS (
    SELECT *, 'stored' AS side FROM old
    UNION ALL SELECT *, 'staged' FROM new
    UNION ALL SELECT *, 'added' FROM (FROM new EXCEPT ALL FROM old)
    UNION ALL SELECT *, 'removed' FROM (FROM old EXCEPT ALL FROM new)
)
SELECT registry_id, fiscal_year, fiscal_quarter,
       coalesce(sum(amount) FILTER (side = 'stored'), 0)::DECIMAL(28,2) AS stored_total,
       coalesce(sum(amount) FILTER (side = 'staged'), 0)::DECIMAL(28,2) AS staged_total,
       (staged_total - stored_total)::DECIMAL(28,2) AS difference,
       count(*) FILTER (side = 'added') AS added_count, count(*) FILTER (side = 'removed') AS removed_count,
       CASE WHEN NOT bool_or(side = 'stored') THEN 'new' WHEN NOT bool_or(side = 'staged') THEN 'withdrawn'
            WHEN added_count + removed_count = 0 THEN 'same' ELSE 'restated' END AS verdict
FROM lines SEMI JOIN old USING (fiscal_year, fiscal_quarter) SEMI JOIN new USING (fiscal_year, fiscal_quarter)
GROUP BY registry_id, fiscal_year, fiscal_quarter
