SELECT *, count(*) OVER peers AS peer_count, rank() OVER (peers ORDER BY total_amount DESC) AS peer_rank,
       cume_dist() OVER (peers ORDER BY total_amount) AS share_at_or_below, avg(total_amount) OVER peers AS peer_mean
FROM (
    SELECT registry_id, fiscal_year, coalesce(modality, 'N/D') AS modality,
           coalesce(sum(amount), 0)::DECIMAL(28,2) AS total_amount
    FROM expenses JOIN insurers USING (registry_id) GROUP BY ALL
)
WINDOW peers AS (PARTITION BY fiscal_year, modality)
