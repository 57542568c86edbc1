SELECT question, answer_rank, registry_id, legal_name, state_code, first_amount, last_amount, growth_percent,
       total_amount, mean_per_insurer, quarters_above
FROM (
    SELECT 'growth' AS question, growth_rank AS answer_rank, * FROM {{top_growth}}
    UNION ALL BY NAME
    SELECT 'states' AS question, state_rank AS answer_rank, * FROM {{top_states}}
    UNION ALL BY NAME
    SELECT 'above_mean' AS question, row_number() OVER (ORDER BY quarters_above DESC, registry_id) AS answer_rank, *
    FROM {{consistently_above_mean}}
)
