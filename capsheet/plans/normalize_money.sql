-- Every distinct salary row (by row_ord) with its money value.
SELECT DISTINCT row_ord, year, player_id, salary,
  CASE WHEN regexp_matches(regexp_replace(replace(replace(salary, '$', ''), ',', ''), '^\s+|\s+$', '', 'g'),
                           '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
       THEN CAST(regexp_replace(replace(replace(salary, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE)
       ELSE 0.0 END AS salary_amount
FROM player_salaries
