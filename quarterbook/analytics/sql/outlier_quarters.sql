WITH centred AS (
    SELECT *, median(total_amount::DECIMAL(32,4)) OVER insurer AS middle FROM {{insurer_quarter_totals}}
    WINDOW insurer AS (PARTITION BY registry_id) QUALIFY count(*) OVER insurer >= 6
)
SELECT registry_id, fiscal_year, fiscal_quarter, total_amount, middle::DOUBLE AS median_total,
       deviation::DOUBLE AS median_deviation, (total_amount - middle) / deviation AS outlier_score
FROM (SELECT *, median(abs(total_amount - middle)) OVER (PARTITION BY registry_id) AS deviation FROM centred)
WHERE deviation > 0 AND abs(total_amount - middle) > 5 * deviation
