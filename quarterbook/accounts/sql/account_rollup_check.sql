WITH accounts AS (
    SELECT registry_id, source_file, fiscal_year, fiscal_quarter, account_code,
           coalesce(sum(amount), 0)::DECIMAL(28,2) AS balance
    FROM (SELECT DISTINCT * FROM {{parsed_ledger}}) WHERE regexp_full_match(account_code, '[0-9]+') GROUP BY ALL
),
families AS (
    SELECT parent.*, child.balance AS child_balance
    FROM accounts child JOIN accounts parent USING (registry_id, source_file, fiscal_year, fiscal_quarter)
    WHERE starts_with(child.account_code, parent.account_code) AND child.account_code <> parent.account_code
    QUALIFY rank() OVER (PARTITION BY child ORDER BY length(parent.account_code) DESC) = 1
)
SELECT registry_id, source_file, fiscal_year, fiscal_quarter, account_code, balance AS parent_amount,
       sum(child_balance)::DECIMAL(28,2) AS children_amount, count(*) AS child_count,
       (balance - children_amount)::DECIMAL(28,2) AS difference
FROM families GROUP BY registry_id, source_file, fiscal_year, fiscal_quarter, account_code, balance
HAVING difference <> 0
