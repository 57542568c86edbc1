WITH quarters AS (
    SELECT registry_id, count(*) AS lines, sum(coalesce(amount, 0)) AS amount
    FROM expenses WHERE amount IS DISTINCT FROM 0 GROUP BY registry_id, fiscal_year, fiscal_quarter
),
zeros AS (SELECT registry_id, count(*) FILTER (amount = 0) AS removed_count FROM expenses GROUP BY ALL)
SELECT registry_id, sum(lines)::BIGINT AS kept_count, removed_count, count(*) AS quarter_count,
       sum(amount)::DECIMAL(28,2) AS total_amount, avg(amount) AS quarterly_mean,
       coalesce(stddev_samp(amount), 0) AS quarterly_stddev
FROM quarters JOIN zeros USING (registry_id) GROUP BY ALL
