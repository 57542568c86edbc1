SELECT fiscal_year, fiscal_quarter, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(*) FILTER (regexp_matches(value, '^[\s\v]|[\s\v]$')) AS padded_count,
       count(DISTINCT value) AS distinct_count, max(length(value))::INT AS max_length
FROM ledger_lines
UNPIVOT INCLUDE NULLS (value FOR column_name IN (registry_text, account_code, description, balance_text))
GROUP BY ALL
