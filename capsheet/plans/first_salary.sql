-- First salary line per player-season and its money value.
SELECT year, player_id, row_ord, salary,
  CASE WHEN regexp_matches(regexp_replace(replace(replace(salary, '$', ''), ',', ''), '^\s+|\s+$', '', 'g'),
                           '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
       THEN CAST(regexp_replace(replace(replace(salary, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE)
       ELSE 0.0 END AS salary_amount
FROM (SELECT *, row_number() OVER (PARTITION BY year, player_id ORDER BY row_ord) AS rn FROM player_salaries)
WHERE rn = 1
