-- One row per season year: first cap row per parsed year, full join with league totals,
-- payroll = teams x cap, price of a win = payroll / wins.
WITH caps_parsed AS (
  SELECT row_ord, salary_cap, cap_2022_dollars,
         string_split(season, '-') AS parts
  FROM salary_caps
), caps_year AS (
  SELECT row_ord, salary_cap, cap_2022_dollars,
         regexp_replace(parts[1], '^\s+|\s+$', '', 'g') AS l,
         regexp_replace(parts[2], '^\s+|\s+$', '', 'g') AS r,
         len(parts) AS n
  FROM caps_parsed
), caps_y AS (
  SELECT row_ord, salary_cap, cap_2022_dollars,
    CASE WHEN n = 2 AND regexp_matches(l, '^[+-]?[0-9]+$') AND regexp_matches(r, '^[+-]?[0-9]+$') THEN
      CASE WHEN r = '00' THEN CAST(l AS BIGINT) + 1
           WHEN CAST(r AS BIGINT) < CAST(right(CAST(CAST(l AS BIGINT) AS VARCHAR), 2) AS BIGINT)
             THEN TRY_CAST(left(CAST(CAST(l AS BIGINT) AS VARCHAR), 2) || r AS BIGINT)
           ELSE CAST(l AS BIGINT) + 1 END
    END AS year
  FROM caps_year
), caps_first AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY year ORDER BY row_ord) AS rn FROM caps_y WHERE year IS NOT NULL
  ) WHERE rn = 1
), caps_money AS (
  SELECT CAST(year AS INTEGER) AS year,
    CASE WHEN regexp_matches(regexp_replace(replace(replace(salary_cap, '$', ''), ',', ''), '^\s+|\s+$', '', 'g'),
                             '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
         THEN CAST(regexp_replace(replace(replace(salary_cap, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE)
         ELSE 0.0 END AS salary_cap,
    CASE WHEN cap_2022_dollars = '' THEN NULL
         WHEN regexp_matches(regexp_replace(replace(replace(cap_2022_dollars, '$', ''), ',', ''), '^\s+|\s+$', '', 'g'),
                             '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
         THEN CAST(regexp_replace(replace(replace(cap_2022_dollars, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE)
         ELSE 0.0 END AS cap_2022_dollars
  FROM caps_first
), league_first AS (
  SELECT year, total_teams, total_wins FROM (
    SELECT *, row_number() OVER (PARTITION BY year ORDER BY row_ord) AS rn FROM league_totals WHERE year IS NOT NULL
  ) WHERE rn = 1
), joined AS (
  SELECT coalesce(c.year, l.year) AS year, c.salary_cap, c.cap_2022_dollars, l.total_teams, l.total_wins
  FROM caps_money c FULL JOIN league_first l ON c.year = l.year
)
SELECT year,
       printf('%d-%02d', year - 1, year % 100) AS season,
       salary_cap, cap_2022_dollars, total_teams, total_wins,
       CAST(total_teams AS DOUBLE) * salary_cap AS league_payroll,
       CASE WHEN total_wins = 0 THEN NULL ELSE CAST(total_teams AS DOUBLE) * salary_cap / total_wins END AS win_share_price
FROM joined
