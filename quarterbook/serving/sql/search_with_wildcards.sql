SELECT search_text, count(registry_id) AS match_count, min(registry_id) AS first_registry_id
FROM (
    SELECT DISTINCT search_text, '%' || lower(strip_accents(search_text)) || '%' AS pattern
    FROM api_requests WHERE endpoint = 'list' AND search_text <> ''
)
LEFT JOIN (SELECT *, lower(strip_accents(legal_name)) AS name FROM insurers) ON name LIKE pattern
GROUP BY search_text
