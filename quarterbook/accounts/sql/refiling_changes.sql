WITH lines AS (
    SELECT *, landed_at = min(landed_at) OVER quarter AS is_first, landed_at = max(landed_at) OVER quarter AS is_last
    FROM (SELECT DISTINCT * FROM {{parsed_ledger}})
    WHERE registry_id IS NOT NULL
    WINDOW quarter AS (PARTITION BY registry_id, fiscal_year, fiscal_quarter)
), accounts AS (
    SELECT registry_id, fiscal_year, fiscal_quarter, account_code,
           (sum(coalesce(amount, 0)) FILTER (WHERE is_first))::DECIMAL(28, 2) AS first_amount,
           (sum(coalesce(amount, 0)) FILTER (WHERE is_last))::DECIMAL(28, 2) AS last_amount
    FROM lines WHERE account_code IS NOT NULL GROUP BY ALL
)
SELECT *, (coalesce(last_amount, 0) - coalesce(first_amount, 0))::DECIMAL(28, 2) AS difference,
       CASE WHEN first_amount IS NULL THEN 'added' WHEN last_amount IS NULL THEN 'removed'
            ELSE 'restated' END AS change_kind
FROM accounts WHERE first_amount IS DISTINCT FROM last_amount
