WITH RECURSIVE remaining AS (
    SELECT fiscal_year, fiscal_quarter, amount, 0 AS pass FROM expenses WHERE amount IS NOT NULL
    UNION ALL
    SELECT fiscal_year, fiscal_quarter, amount, pass + 1 FROM remaining WHERE pass < 10
    WINDOW period AS (PARTITION BY fiscal_year, fiscal_quarter)
    QUALIFY min(amount) OVER period = max(amount) OVER period
         OR abs(amount - avg(amount) OVER period) <= 3 * stddev_samp(amount) OVER period
),
passes AS (
    SELECT fiscal_year, fiscal_quarter, pass, count(*) AS n, avg(amount) AS mean, max(amount) AS top
    FROM remaining GROUP BY ALL
)
SELECT fiscal_year, fiscal_quarter, max(n) AS amount_count, min_by(mean, pass) AS plain_mean, min(n) AS kept_count,
       max_by(mean, pass) AS clipped_mean, min(top) AS max_kept, (count(DISTINCT n) - 1)::INT AS round_count
FROM passes GROUP BY ALL
