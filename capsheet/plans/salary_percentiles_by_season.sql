-- Per season: n, min, values at position ceil(q x n) for q = 0.1, 0.5, 0.9, max.
WITH v AS (
  SELECT year,
    CASE WHEN regexp_matches(regexp_replace(replace(replace(salary, '$', ''), ',', ''), '^\s+|\s+$', '', 'g'),
                             '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
         THEN CAST(regexp_replace(replace(replace(salary, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE)
         ELSE 0.0 END AS salary
  FROM (SELECT *, row_number() OVER (PARTITION BY year, player_id ORDER BY row_ord) AS rn FROM player_salaries)
  WHERE rn = 1
), ranked AS (
  SELECT year, salary, row_number() OVER (PARTITION BY year ORDER BY salary) AS pos, count(*) OVER (PARTITION BY year) AS n
  FROM v
)
SELECT year, max(n) AS n, min(salary) AS min_salary,
  max(CASE WHEN pos = ceil(0.1 * n) THEN salary END) AS p10,
  max(CASE WHEN pos = ceil(0.5 * n) THEN salary END) AS p50,
  max(CASE WHEN pos = ceil(0.9 * n) THEN salary END) AS p90,
  max(salary) AS max_salary
FROM ranked GROUP BY year
