SELECT *, total_amount / nullif(sum(total_amount) OVER (PARTITION BY fiscal_year, fiscal_quarter), 0) AS amount_share
FROM (
    SELECT fiscal_year, fiscal_quarter,
           CASE WHEN registry_id IS NULL THEN 'no_id' WHEN entry.line_no IS NULL THEN 'unregistered'
                WHEN NOT cnpj_valid THEN 'invalid_cnpj' ELSE 'valid' END AS standing,
           count(*) AS line_count, count(DISTINCT registry_id) AS insurer_count,
           coalesce(sum(amount), 0)::DECIMAL(28,2) AS total_amount
    FROM {{parsed_staged}} LEFT JOIN {{first_registry_rows}} entry USING (registry_id) GROUP BY ALL
)
