-- The league's two files by season: the first line of each, fields with commas in double quotes.
WITH l AS (
  SELECT file_name, line_no, regexp_extract(trim(line, E' \t\r\n'), '^([^,]*),("[^"]*"|[^,]*),("[^"]*"|[^,]*)$', ['s', 'a', 'b']) AS f
  FROM league_lines WHERE line_no <> 0
), v AS (
  SELECT file_name, line_no, trim(f.s, E' \t\r') AS season, trim(trim(f.a, '"'), E' \t\r') AS a, trim(trim(f.b, '"'), E' \t\r') AS b FROM l
), d AS (
  SELECT * FROM v WHERE season <> '' QUALIFY row_number() OVER (PARTITION BY file_name, season ORDER BY line_no) = 1
), c AS (SELECT * FROM d WHERE file_name = 'salary_caps.csv'), t AS (SELECT * FROM d WHERE file_name = 'league_wins_teams.csv')
SELECT season, CAST(left(season, 4) AS INTEGER) + 1 AS year,
       CASE WHEN c.season IS NOT NULL THEN coalesce(TRY_CAST(translate(c.a, '$,', '') AS DOUBLE), 0) END AS salary_cap,
       CASE WHEN c.b <> '' THEN coalesce(TRY_CAST(translate(c.b, '$,', '') AS DOUBLE), 0) END AS cap_2022_dollars,
       TRY_CAST(t.a AS INTEGER) AS total_wins, TRY_CAST(t.b AS INTEGER) AS total_teams
FROM c FULL JOIN t USING (season)
