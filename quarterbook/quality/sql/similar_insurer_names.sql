WITH names AS (
    SELECT lower(strip_accents(regexp_replace(legal_name, '^[\s\v]+|[\s\v]+$', '', 'g'))) AS name,
           min(registry_id) AS id
    FROM insurers WHERE legal_name NOT LIKE 'Reg. ANS %' GROUP BY ALL
)
SELECT a.name AS name_a, b.name AS name_b, levenshtein(a.name, b.name)::INT AS edit_distance,
       a.id AS registry_id_a, b.id AS registry_id_b
FROM names a JOIN names b ON a.name < b.name AND abs(length(a.name) - length(b.name)) <= 2
WHERE edit_distance <= 2
