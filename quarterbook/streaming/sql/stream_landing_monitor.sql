SELECT landed_at::DATE AS landing_date, fiscal_year, fiscal_quarter, count(*) AS row_count,
       count(*) - count(registry_id) AS no_id_count,
       (landing_date - last_day(make_date(fiscal_year, fiscal_quarter * 3, 1)))::INT AS days_after_close,
       days_after_close > 90 AS is_late
FROM {{parsed_ledger}} GROUP BY landing_date, fiscal_year, fiscal_quarter
