SELECT * EXCLUDE (filed_in_both), (row_number() OVER (ORDER BY growth_percent DESC, registry_id))::INT AS growth_rank
FROM {{endpoint_growth}} QUALIFY growth_rank <= 5
