SELECT *, ((last_amount - first_amount) * 100)::DOUBLE / (first_amount * 100)::DOUBLE * 100 AS growth_percent
FROM {{endpoint_totals}} WHERE first_amount > 0
