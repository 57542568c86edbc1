SELECT DISTINCT line_id, account_code,
       CASE WHEN has_description THEN regexp_matches(description, '(?i)evento|sinistro') END AS keyword_label
FROM ledger_lines
QUALIFY account_code LIKE '4%'
    AND (keyword_label IS NULL OR rank() OVER (ORDER BY fiscal_year DESC, fiscal_quarter DESC) = 1)
