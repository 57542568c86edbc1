WITH totals AS {{insurer_quarter_totals}}
SELECT now.registry_id, now.fiscal_year, now.fiscal_quarter, now.total_amount,
       (now.total_amount - quarter_ago.total_amount) / quarter_ago.total_amount * 100 AS quarter_growth_percent,
       (now.total_amount - year_ago.total_amount) / year_ago.total_amount * 100 AS year_growth_percent,
       (sum(now.total_amount) OVER (PARTITION BY now.registry_id, now.fiscal_year ORDER BY now.fiscal_quarter)
       )::DECIMAL(28,2) AS year_running_total
FROM totals now
LEFT JOIN totals quarter_ago ON quarter_ago.registry_id = now.registry_id
     AND quarter_ago.quarter_index = now.quarter_index - 1 AND quarter_ago.total_amount > 0
LEFT JOIN totals year_ago ON year_ago.registry_id = now.registry_id
     AND year_ago.quarter_index = now.quarter_index - 4 AND year_ago.total_amount > 0
