SELECT CASE WHEN digits IS NULL THEN 'missing'
            WHEN length(digits) <> 14 THEN 'wrong_length'
            WHEN list_unique(d) = 1 THEN 'same_digits'
            WHEN d[13] <> if(first_rest < 2, 0, 11 - first_rest) THEN 'first_check'
            WHEN d[14] <> if(second_rest < 2, 0, 11 - second_rest) THEN 'second_check'
            ELSE 'valid' END
FROM (
    SELECT string_split(rpad(digits, 14, '0'), '')::INT[] AS d,
           list_dot_product(d[1:12], [5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2])::INT % 11 AS first_rest,
           list_dot_product(d[1:13], [6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2])::INT % 11 AS second_rest
)
