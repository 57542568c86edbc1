WITH names AS (
    SELECT min(legal_name) AS legal_name, sum(amount)::DECIMAL(28,2) AS name_total
    FROM expenses JOIN insurers USING (registry_id) GROUP BY lower(strip_accents(insurers.legal_name))
),
leaders AS (
    SELECT *, row_number() OVER (ORDER BY name_total DESC NULLS LAST, legal_name NULLS LAST) AS place FROM names
),
overall AS (
    SELECT coalesce(sum(amount), 0)::DECIMAL(28,2) AS total_amount, coalesce(avg(amount), 0) AS mean_amount,
           greatest(count(amount), 1) AS n, ((abs(total_amount) * 2000)::HUGEINT + n) // (2 * n) AS thousandths
    FROM expenses
)
SELECT coalesce(place, 0)::INT AS top_rank, legal_name, name_total, total_amount, mean_amount,
       concat('R$ ', if(total_amount < 0 AND thousandths > 0, '-', ''),
              replace(format('{:,}', (thousandths // 1000)::BIGINT), ',', '.'), ',',
              regexp_replace(printf('%03d', (thousandths % 1000)::INT), '0$', '')) AS mean_text
FROM overall LEFT JOIN leaders ON place <= 5
