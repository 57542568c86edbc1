SELECT wording, count(*) AS approx_count, regexp_matches(wording, 'evento|sinistro') AS has_keyword
FROM (
    SELECT lower(strip_accents(regexp_replace(description, '^[\s\v]+|[\s\v]+$', '', 'g'))) AS wording
    FROM ledger_lines WHERE account_code LIKE '4%' AND description IS NOT NULL
)
GROUP BY wording QUALIFY count(*) * 200 >= sum(count(*)) OVER ()
