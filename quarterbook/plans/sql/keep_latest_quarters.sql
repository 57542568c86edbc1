SELECT expense_id, registry_id, fiscal_year, fiscal_quarter, amount,
       (dense_rank() OVER (ORDER BY fiscal_year DESC, fiscal_quarter DESC))::INT AS recency
FROM expenses QUALIFY recency <= 3
