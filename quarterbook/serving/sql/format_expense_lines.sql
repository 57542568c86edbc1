SELECT expense_id, period_label || '/' || fiscal_year AS period_text,
       'R$ ' || if(amount < 0, '-', '') || replace(format('{:,}', trunc(abs(amount))::BIGINT), ',', '.')
             || ',' || right(amount::VARCHAR, 2) AS amount_text
FROM expenses
