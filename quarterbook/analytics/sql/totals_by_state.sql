SELECT state_code, sum(amount)::DECIMAL(28,2) AS total_amount, count(DISTINCT registry_id) AS insurer_count,
       total_amount / insurer_count AS mean_per_insurer
FROM expenses JOIN insurers USING (registry_id) WHERE state_code IS NOT NULL GROUP BY state_code
