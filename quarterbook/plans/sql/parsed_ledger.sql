SELECT *,
       {{id_of_registry_text}} AS registry_id,
       {{value_of_number_text}} AS amount,
       coalesce(account_code LIKE '4%' AND (NOT has_description
                OR description ILIKE '%evento%' OR description ILIKE '%sinistro%'), false) AS is_claim
FROM (SELECT *, replace(replace(balance_text, '.', ''), ',', '.') AS number_text FROM ledger_lines)
