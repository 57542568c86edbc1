SELECT try_cast(regexp_extract(registry_text, '^[\s\v]*([0-9]{1,18})[\s\v]*$', 1) AS BIGINT)
