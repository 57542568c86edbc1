WITH span AS (
    SELECT min(fiscal_year * 4 + fiscal_quarter - 1) AS low, max(fiscal_year * 4 + fiscal_quarter - 1) AS high
    FROM expenses
),
calendar AS (
    SELECT (i // 4)::INT AS fiscal_year, (i % 4 + 1)::INT AS fiscal_quarter, i = low AS is_first, i = high AS is_last
    FROM (SELECT *, unnest(generate_series(low, high)) AS i FROM span)
)
SELECT fiscal_year * 10 + fiscal_quarter AS period_key, fiscal_year, fiscal_quarter,
       make_date(fiscal_year, fiscal_quarter * 3 - 2, 1) AS start_date,
       last_day(make_date(fiscal_year, fiscal_quarter * 3, 1)) AS end_date,
       count(expense_id) AS line_count, count(DISTINCT registry_id) AS insurer_count,
       count(DISTINCT period_label) AS label_count, coalesce(sum(amount), 0)::DECIMAL(28,2) AS total_amount,
       is_first, is_last
FROM calendar LEFT JOIN expenses USING (fiscal_year, fiscal_quarter) GROUP BY ALL
