WITH delivered AS (
    SELECT registry_id, fiscal_year, fiscal_quarter, amount FROM {{parsed_staged}} WHERE registry_id IS NOT NULL
),
fact AS (
    FROM delivered
    UNION ALL
    SELECT registry_id, fiscal_year, fiscal_quarter, amount
    FROM expenses ANTI JOIN delivered USING (fiscal_year, fiscal_quarter)
),
dimension AS (FROM insurers UNION ALL FROM {{build_insurer_dimension}} ANTI JOIN insurers USING (registry_id))
SELECT registry_id, fiscal_year, fiscal_quarter, legal_name, state_code, count(*) AS line_count,
       coalesce(sum(amount), 0)::DECIMAL(28,2) AS total_amount
FROM fact LEFT JOIN dimension USING (registry_id) GROUP BY ALL
