SELECT * FROM {{parsed_registry}}
WHERE registry_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY registry_id ORDER BY line_no) = 1
