SELECT registry_id, legal_name, state_code, count(DISTINCT (fiscal_year, fiscal_quarter)) AS quarters_above
FROM {{lines_above_global_mean}} JOIN insurers USING (registry_id)
GROUP BY ALL HAVING quarters_above >= 2
