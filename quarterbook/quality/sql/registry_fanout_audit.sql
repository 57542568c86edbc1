WITH repeated AS (
    SELECT registry_id, count(*) AS row_count, min(line_no) AS first_line_no,
           count(DISTINCT [cnpj, legal_name, modality, state_code]) > 1 AS rows_conflict
    FROM {{parsed_registry}} GROUP BY ALL HAVING count(registry_id) > 1
)
SELECT repeated.*, count(line_no) AS line_count, coalesce(sum(amount), 0)::DECIMAL(28,2) AS true_total,
       (true_total * (row_count - 1))::DECIMAL(28,2) AS excess_amount
FROM repeated LEFT JOIN {{parsed_staged}} USING (registry_id)
GROUP BY repeated.registry_id, row_count, first_line_no, rows_conflict
