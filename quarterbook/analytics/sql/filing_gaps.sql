WITH filed AS {{insurer_quarter_totals}},
due AS (
    SELECT registry_id, last, unnest(generate_series(first, last)) AS quarter_index
    FROM (
        SELECT registry_id, min(quarter_index) AS first,
               (SELECT max(fiscal_year * 4 + fiscal_quarter - 1) FROM expenses) AS last
        FROM filed GROUP BY registry_id
    )
),
missed AS (
    SELECT *, (quarter_index // 4 * 10 + quarter_index % 4 + 1)::INT AS period,
           quarter_index - rank() OVER (PARTITION BY registry_id ORDER BY quarter_index) AS run
    FROM due ANTI JOIN filed USING (registry_id, quarter_index)
)
SELECT registry_id, min(period) AS from_period, max(period) AS to_period, count(*)::INT AS quarter_count,
       if(bool_or(quarter_index = last), 'stopped', 'paused') AS gap_kind,
       registry_id IN (SELECT registry_id FROM {{first_registry_rows}}) AS is_registered
FROM missed GROUP BY registry_id, run
