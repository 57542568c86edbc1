WITH lines AS (
    SELECT fiscal_year, fiscal_quarter, amount, 'stored' AS outcome FROM expenses
    UNION ALL
    SELECT fiscal_year, fiscal_quarter, amount,
           CASE WHEN [fiscal_year, fiscal_quarter] IN (SELECT [fiscal_year, fiscal_quarter] FROM expenses)
                THEN 'skipped'
                WHEN registry_id IN (SELECT registry_id FROM insurers) THEN 'appended'
                ELSE 'rejected' END
    FROM {{parsed_staged}}
)
SELECT fiscal_year, fiscal_quarter,
       count(*) FILTER (outcome = 'skipped') AS skipped_count,
       count(*) FILTER (outcome = 'rejected') AS rejected_count,
       count(*) FILTER (outcome = 'appended') AS appended_count,
       count(*) FILTER (outcome IN ('stored', 'appended')) AS line_count,
       coalesce(sum(amount) FILTER (outcome IN ('stored', 'appended')), 0)::DECIMAL(28,2) AS total_amount
FROM lines GROUP BY ALL
