SELECT (row_number() OVER (ORDER BY insurer_total DESC, registry_id))::INT AS top_rank, *,
       (SELECT coalesce(sum(amount), 0)::DECIMAL(28,2) FROM expenses) AS total_amount,
       (SELECT coalesce(avg(amount), 0) FROM expenses) AS mean_amount
FROM (
    SELECT registry_id, legal_name, coalesce(sum(amount), 0)::DECIMAL(28,2) AS insurer_total
    FROM expenses JOIN insurers USING (registry_id) GROUP BY ALL
)
QUALIFY top_rank <= 5
