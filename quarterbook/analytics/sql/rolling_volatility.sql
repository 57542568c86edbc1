WITH totals AS {{insurer_quarter_totals}}
SELECT now.registry_id, now.fiscal_year, now.fiscal_quarter, count(*) AS quarter_count,
       sum(span.total_amount)::DECIMAL(28,2) AS span_total, avg(span.total_amount) AS span_mean,
       coalesce(stddev_samp(span.total_amount), 0) AS span_stddev
FROM totals now
JOIN totals span ON span.registry_id = now.registry_id AND now.quarter_index - span.quarter_index BETWEEN 0 AND 3
GROUP BY ALL
