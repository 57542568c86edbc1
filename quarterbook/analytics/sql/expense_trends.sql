SELECT registry_id, count(*) AS quarter_count, avg(total_amount) AS mean_total,
       regr_slope(total_amount, quarter_index) AS slope_per_quarter,
       CASE WHEN count(DISTINCT total_amount) > 1 THEN corr(total_amount, quarter_index) ** 2 END AS r_squared
FROM {{insurer_quarter_totals}} GROUP BY registry_id HAVING count(*) >= 3
