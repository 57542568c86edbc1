WITH loads AS (
    SELECT registry_id, fiscal_year, fiscal_quarter, loaded_at, min(expense_id) AS first_expense_id,
           count(*) AS line_count, coalesce(sum(amount), 0)::DECIMAL(28,2) AS total_amount,
           list(amount ORDER BY amount) AS amounts
    FROM expenses WHERE registry_id IS NOT NULL GROUP BY ALL
)
SELECT registry_id, fiscal_year, fiscal_quarter,
       (rank() OVER (PARTITION BY registry_id, fiscal_year, fiscal_quarter ORDER BY loaded_at))::INT AS load_no,
       first_expense_id, line_count, total_amount,
       rank() OVER (PARTITION BY registry_id, fiscal_year, fiscal_quarter, amounts ORDER BY loaded_at) > 1 AS is_copy
FROM loads QUALIFY load_no > 1
