-- Per season: rows, copies, multi-line players, unreadable and negative amounts.
WITH d AS (
  SELECT DISTINCT year, row_ord, player_id, salary FROM player_salaries
), t AS (
  SELECT year, row_ord, player_id, salary,
    regexp_replace(replace(replace(salary, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS txt
  FROM d
), m AS (
  SELECT year, player_id,
    salary IS NULL OR NOT regexp_matches(txt, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') AS unreadable,
    CASE WHEN regexp_matches(txt, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(txt AS DOUBLE) ELSE 0.0 END < 0 AS negative
  FROM t
), all_rows AS (
  SELECT year, count(*) AS rows FROM player_salaries GROUP BY year
), per_year AS (
  SELECT year, count(*) AS distinct_rows,
         count(*) FILTER (WHERE unreadable) AS unreadable,
         count(*) FILTER (WHERE negative) AS negative
  FROM m GROUP BY year
), multi AS (
  SELECT year, count(*) AS multi_line_players FROM (
    SELECT year, player_id FROM m GROUP BY year, player_id HAVING count(*) >= 2
  ) GROUP BY year
)
SELECT a.year, a.rows, a.rows - p.distinct_rows AS copy_rows, coalesce(mu.multi_line_players, 0) AS multi_line_players,
       p.unreadable, p.negative
FROM all_rows a JOIN per_year p USING (year) LEFT JOIN multi mu USING (year)
