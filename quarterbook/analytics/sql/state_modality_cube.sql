SELECT grouping(state_code, modality, fiscal_year)::INT AS rollup_level, state_code, modality, fiscal_year,
       count(*) AS line_count, count(DISTINCT registry_id) AS insurer_count,
       coalesce(sum(amount), 0)::DECIMAL(28,2) AS total_amount,
       total_amount / nullif(insurer_count, 0) AS mean_per_insurer
FROM (
    SELECT expenses.*, coalesce(state_code, 'N/D') AS state_code, coalesce(modality, 'N/D') AS modality
    FROM expenses LEFT JOIN insurers USING (registry_id)
)
GROUP BY CUBE (state_code, modality, fiscal_year) HAVING count(*) > 0
