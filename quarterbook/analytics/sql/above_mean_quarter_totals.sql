WITH high AS (
    SELECT * FROM {{insurer_quarter_totals}}
    WINDOW market AS (PARTITION BY quarter_index)
    QUALIFY total_amount * count(*) OVER market > sum(total_amount) OVER market
),
runs AS (
    SELECT registry_id, count(*) AS quarters
    FROM (SELECT *, quarter_index - rank() OVER (PARTITION BY registry_id ORDER BY quarter_index) AS run FROM high)
    GROUP BY registry_id, run
)
SELECT registry_id, legal_name, sum(quarters)::BIGINT AS quarters_above, max(quarters) AS longest_run
FROM runs JOIN insurers USING (registry_id) GROUP BY ALL HAVING quarters_above >= 2
