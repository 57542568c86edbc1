WITH asked AS (
    SELECT request_id, coalesce(search_text, '') AS search_text, coalesce(page_no, 1) AS page_no,
           coalesce(page_size, 10) AS page_size
    FROM api_requests WHERE endpoint = 'list'
),
matches AS (
    SELECT *, row_number() OVER (PARTITION BY search_text ORDER BY registry_id) AS place
    FROM (SELECT DISTINCT search_text, lower(strip_accents(search_text)) AS search FROM asked)
    JOIN (SELECT *, lower(strip_accents(legal_name)) AS name FROM insurers)
      ON search_text = '' OR contains(name, search)
)
SELECT request_id, coalesce(place - (page_no::BIGINT - 1) * page_size, 0)::INT AS slot, page_no, page_size,
       (SELECT count(*) FROM matches WHERE matches.search_text = asked.search_text) AS total_matches,
       registry_id, cnpj, legal_name, modality, state_code
FROM asked
LEFT JOIN matches ON matches.search_text = asked.search_text
     AND place - (page_no::BIGINT - 1) * page_size BETWEEN 1 AND page_size
WHERE page_no >= 1 AND page_size >= 0
