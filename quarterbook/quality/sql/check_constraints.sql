WITH checks AS (
    SELECT 'registry_rows' AS table_name, line_no, unnest([
        ('registry_text', 'missing_key', registry_id IS NULL),
        ('registry_text', 'int_overflow', registry_id > 2147483647),
        ('registry_text', 'duplicate_key', count(registry_id) OVER (PARTITION BY registry_id) > 1),
        ('cnpj', 'too_long', length(cnpj) > 20),
        ('legal_name', 'too_long', length(legal_name) > 255),
        ('modality', 'too_long', length(modality) > 100),
        ('state_code', 'too_long', length(state_code) > 2)]) AS test
    FROM {{parsed_registry}}
    UNION ALL
    SELECT 'staged_expenses', line_no, unnest([
        ('legal_name', 'missing_key', registry_id IS NULL),
        ('legal_name', 'int_overflow', registry_id > 2147483647),
        ('period_label', 'too_long', length(period_label) > 10),
        ('amount_text', 'bad_amount', amount_text IS NOT NULL AND amount IS NULL)])
    FROM {{parsed_staged}}
)
SELECT table_name, line_no, test[1] AS column_name, test[2] AS rule_name FROM checks WHERE test[3]
