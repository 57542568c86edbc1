WITH totals AS (
    SELECT legal_name, state_code, cnpj, sum(amount)::DECIMAL(28,2) AS total_amount
    FROM {{enrich_and_validate}} GROUP BY ALL
),
stats AS (
    SELECT legal_name, state_code, (sum(quarter_total) * 100)::HUGEINT AS cents, count(*) AS n,
           abs(cents) // n AS whole, 2 * (abs(cents) % n) AS twice_rest,
           coalesce(stddev_samp(quarter_total), 0) AS deviation
    FROM {{quarterly_totals}} GROUP BY legal_name, state_code
)
SELECT totals.*,
       ((sign(cents) * (whole + (twice_rest > n OR twice_rest = n AND whole % 2 = 1)::INT))::DECIMAL(30,0)
        * 0.01)::DECIMAL(28,2) AS quarterly_mean,
       round_even(deviation, 2) AS quarterly_stddev,
       row_number() OVER (ORDER BY total_amount DESC, legal_name, state_code, cnpj) AS report_rank
FROM totals JOIN stats USING (legal_name, state_code)
