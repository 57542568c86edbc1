WITH ranked AS (
    SELECT state_code, fiscal_year, fiscal_quarter, total_amount AS amount, sum(total_amount) OVER market AS whole,
           sum(total_amount) OVER (market ORDER BY total_amount DESC, registry_id) - total_amount AS larger_ones
    FROM {{insurer_quarter_totals}} JOIN insurers USING (registry_id)
    WHERE state_code IS NOT NULL AND total_amount > 0
    WINDOW market AS (PARTITION BY state_code, quarter_index)
)
SELECT state_code, fiscal_year, fiscal_quarter, count(*) AS insurer_count, sum(amount)::DECIMAL(28,2) AS total_amount,
       median(amount::DOUBLE) AS median_total, max(amount / whole) AS top_share,
       sum((amount / whole) ** 2) AS concentration,
       count(*) FILTER (larger_ones < 0.8 * whole) AS insurers_for_80_percent
FROM ranked GROUP BY ALL
