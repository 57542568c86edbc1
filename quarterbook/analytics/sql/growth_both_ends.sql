SELECT * EXCLUDE (filed_in_both), row_number() OVER (ORDER BY growth_percent DESC, registry_id) AS growth_rank
FROM {{endpoint_growth}} WHERE filed_in_both
