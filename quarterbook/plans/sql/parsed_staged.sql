SELECT *,
       CASE WHEN length(id_text) BETWEEN 1 AND 18 THEN id_text::BIGINT END AS registry_id,
       {{value_of_number_text}} AS amount
FROM (
    SELECT *, regexp_extract(legal_name, 'Reg\. ANS ([0-9]+)', 1) AS id_text, amount_text AS number_text
    FROM staged_expenses
)
