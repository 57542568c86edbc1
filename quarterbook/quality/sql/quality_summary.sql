FROM (
    SELECT count(*) AS line_count, count(*) FILTER (amount = 0) AS zero_count,
           count(*) FILTER (amount IS NULL) AS unreadable_count, count(registry_id) AS usable_count
    FROM {{parsed_staged}}
) POSITIONAL JOIN (
    SELECT count(*) AS enriched_count, count(*) FILTER (registry_line_no IS NULL) AS unmatched_count,
           count(*) FILTER (NOT cnpj_valid) AS invalid_cnpj_count
    FROM {{enrich_and_validate}}
)
