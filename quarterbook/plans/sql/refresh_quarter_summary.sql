SELECT registry_id, fiscal_year, fiscal_quarter, count(*) AS line_count, count(amount) AS amount_count,
       coalesce(sum(amount), 0)::DECIMAL(28,2) AS total_amount, min(amount) AS min_amount, max(amount) AS max_amount
FROM expenses GROUP BY ALL
