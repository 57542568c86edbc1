SELECT source_file,
       CASE WHEN balance_text IS NULL OR regexp_full_match(balance_text, '[\s\v]*') THEN 'missing'
            WHEN amount IS NULL THEN 'unreadable'
            ELSE ['negative', 'zero', 'positive'][sign(amount) + 2] END AS outcome,
       count(*) AS line_count, sum(amount)::DECIMAL(28,2) AS total_amount
FROM {{parsed_ledger}} GROUP BY ALL
