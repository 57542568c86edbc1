SELECT CASE WHEN state_code NOT IN ('N/D', 'nan', 'None') THEN nullif(nullif(left(state_code, 2), 'No'), 'na') END
