SELECT state_code, fiscal_year, fiscal_quarter,
       (row_number() OVER (market ORDER BY total_amount DESC, registry_id))::INT AS state_rank,
       registry_id, legal_name, total_amount,
       CASE WHEN sum(total_amount) OVER market > 0 THEN total_amount / sum(total_amount) OVER market END AS state_share
FROM {{insurer_quarter_totals}} JOIN insurers USING (registry_id)
WHERE state_code IS NOT NULL
WINDOW market AS (PARTITION BY state_code, quarter_index)
QUALIFY state_rank <= 5
