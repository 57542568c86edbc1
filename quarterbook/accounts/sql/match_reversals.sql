WITH lines AS (
    SELECT *, rank() OVER (PARTITION BY registry_id, fiscal_year, fiscal_quarter, amount ORDER BY expense_id) AS turn
    FROM expenses
)
SELECT reversal.expense_id AS reversal_id, registry_id, fiscal_year, fiscal_quarter, amount,
       original.expense_id AS original_id
FROM lines reversal
LEFT JOIN (SELECT * REPLACE (-amount AS amount) FROM lines) original
USING (registry_id, fiscal_year, fiscal_quarter, amount, turn)
WHERE amount < 0
