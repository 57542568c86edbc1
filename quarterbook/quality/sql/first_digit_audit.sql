WITH lines AS (
    SELECT registry_id, nullif(regexp_extract(amount::VARCHAR, '[1-9]'), '')::INTEGER AS first_digit
    FROM expenses WHERE registry_id IS NOT NULL
), cells AS (
    SELECT registry_id, digit, count(first_digit) AS lines, count(*) FILTER (WHERE first_digit = digit) AS seen,
           nullif(count(first_digit), 0) * log10(1 + 1 / digit) AS expected
    FROM (SELECT *, unnest(range(1, 10)) AS digit FROM lines) GROUP BY registry_id, digit
)
SELECT registry_id, lines AS amount_count, sum(pow(seen - expected, 2) / expected) AS chi_square,
       arg_max(digit, (seen - expected) / sqrt(expected))::INTEGER AS excess_digit, lines >= 110 AS is_testable,
       CASE WHEN is_testable THEN chi_square > 26.124 END AS is_suspect
FROM cells GROUP BY registry_id, lines
