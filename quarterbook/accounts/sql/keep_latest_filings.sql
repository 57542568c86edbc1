SELECT DISTINCT line_id, registry_id, fiscal_year, fiscal_quarter, source_file, account_code, balance_text
FROM {{latest_filing_lines}}
