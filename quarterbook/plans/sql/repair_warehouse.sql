WITH lines AS (
    SELECT *, registry_id IS NULL
              OR loaded_at = max(loaded_at) OVER (PARTITION BY registry_id, fiscal_year, fiscal_quarter) AS stays
    FROM expenses
), totals AS (
    SELECT registry_id, fiscal_year, fiscal_quarter,
           count(*) FILTER (stays) AS line_count,
           coalesce(sum(amount) FILTER (stays), 0)::DECIMAL(28,2) AS total_amount,
           count(*) FILTER (NOT stays) AS removed_count,
           coalesce(sum(amount) FILTER (NOT stays), 0)::DECIMAL(28,2) AS removed_amount
    FROM lines GROUP BY ALL
), dimension AS (
    SELECT registry_id, cnpj, legal_name, state_code, false AS is_new FROM insurers
    UNION ALL
    SELECT registry_id, coalesce(cnpj, 'N/D'), coalesce(legal_name, 'Reg. ANS ' || registry_id),
           {{cleaned_state_code}}, true
    FROM (SELECT registry_id FROM expenses EXCEPT SELECT registry_id FROM insurers)
    LEFT JOIN {{first_registry_rows}} USING (registry_id)
)
SELECT totals.*, cnpj, legal_name, state_code, is_new IS TRUE AS insurer_added
FROM totals LEFT JOIN dimension USING (registry_id)
