SELECT *, (row_number() OVER (ORDER BY total_amount DESC NULLS LAST, state_code))::INT AS state_rank
FROM {{totals_by_state}} QUALIFY state_rank <= 5
