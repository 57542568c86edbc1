SELECT registry_id, avg(ln(total_amount)) AS log_size, stddev_pop(ln(total_amount)) AS log_volatility,
       regr_slope(ln(total_amount), quarter_index) AS log_growth
FROM {{insurer_quarter_totals}} WHERE total_amount > 0 GROUP BY registry_id HAVING count(*) >= 4
