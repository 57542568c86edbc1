WITH lines AS (
    SELECT *, rank() OVER (ORDER BY fiscal_year, fiscal_quarter) = 1 AS is_first,
           rank() OVER (ORDER BY fiscal_year DESC, fiscal_quarter DESC) = 1 AS is_last
    FROM expenses
)
SELECT registry_id, legal_name, coalesce(sum(amount) FILTER (is_first), 0)::DECIMAL(28,2) AS first_amount,
       coalesce(sum(amount) FILTER (is_last), 0)::DECIMAL(28,2) AS last_amount,
       bool_or(is_first) AND bool_or(is_last) AS filed_in_both
FROM lines JOIN insurers USING (registry_id) WHERE is_first OR is_last GROUP BY ALL
