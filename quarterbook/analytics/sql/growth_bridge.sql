WITH totals AS {{insurer_quarter_totals}},
steps AS (
    SELECT coalesce(new.quarter_index, old.quarter_index + 1) AS i, old.total_amount AS was, new.total_amount AS now
    FROM totals old
    FULL JOIN totals new ON new.registry_id = old.registry_id AND new.quarter_index = old.quarter_index + 1
)
SELECT (i // 4)::INT AS fiscal_year, (i % 4 + 1)::INT AS fiscal_quarter,
       coalesce(sum(was), 0)::DECIMAL(28,2) AS previous_total, coalesce(sum(now), 0)::DECIMAL(28,2) AS current_total,
       count(now) FILTER (was IS NULL) AS entered_count,
       coalesce(sum(now) FILTER (was IS NULL), 0)::DECIMAL(28,2) AS entered_amount,
       count(was) FILTER (now IS NULL) AS left_count,
       coalesce(sum(was) FILTER (now IS NULL), 0)::DECIMAL(28,2) AS left_amount,
       coalesce(sum(now - was) FILTER (now > was), 0)::DECIMAL(28,2) AS increase_amount,
       coalesce(sum(was - now) FILTER (now < was), 0)::DECIMAL(28,2) AS decrease_amount
FROM (SELECT unnest(generate_series(min(quarter_index) + 1, max(quarter_index))) AS i FROM totals)
LEFT JOIN steps USING (i) GROUP BY i
