WITH lines AS (
    SELECT row_no, doc_id, text, unnest(parts) AS line, generate_subscripts(parts, 1) AS position
    FROM (SELECT row_number() OVER () AS row_no, doc_id, text, string_split(coalesce(text, ''), chr(10)) AS parts
          FROM documents)
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), common AS (
    SELECT key, true AS is_common FROM keyed
    WHERE key <> '' GROUP BY key HAVING count(DISTINCT (doc_id, md5(text))) >= 10
)
SELECT doc_id, count(*) AS n_lines, count(is_common) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (WHERE is_common IS NULL), '')) AS kept_sha256
FROM keyed LEFT JOIN common USING (key)
GROUP BY row_no, doc_id
