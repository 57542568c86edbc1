SELECT expense_id, registry_id, fiscal_year, fiscal_quarter, amount FROM expenses
QUALIFY amount::DECIMAL(38,2) * count(amount) OVER () > sum(amount) OVER ()
