SELECT registry_id, fiscal_year, fiscal_quarter, fiscal_year * 4 + fiscal_quarter - 1 AS quarter_index,
       count(*) AS line_count, coalesce(sum(amount), 0)::DECIMAL(28,2) AS total_amount
FROM expenses WHERE registry_id IS NOT NULL GROUP BY ALL
