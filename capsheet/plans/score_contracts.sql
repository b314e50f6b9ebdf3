-- Every scorable regular-season player-season with cost per win share, overpay index,
-- rating and adjusted salary. First rows by row_ord; trade summaries (one digit + TM)
-- take the last row's team; rounding is printf('%.2f'), i.e. exact half-even.
WITH sal AS (
  SELECT year, player_id, salary FROM (
    SELECT *, row_number() OVER (PARTITION BY year, player_id ORDER BY row_ord) AS rn FROM player_salaries
  ) WHERE rn = 1
), sal_money AS (
  SELECT year, player_id,
    CASE WHEN regexp_matches(regexp_replace(replace(replace(salary, '$', ''), ',', ''), '^\s+|\s+$', '', 'g'),
                             '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
         THEN CAST(regexp_replace(replace(replace(salary, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE)
         ELSE 0.0 END AS salary
  FROM sal
), pg_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY year, player_id ORDER BY row_ord) AS rn,
            count(*) OVER (PARTITION BY year, player_id) AS n,
            row_number() OVER (PARTITION BY year, player_id ORDER BY row_ord DESC) AS rn_last
  FROM per_game_stats WHERE phase = 'reg_season'
), pg AS (
  SELECT f.year, f.player_id, f.player_name, f.age,
         CASE WHEN f.n >= 2 AND regexp_matches(f.team, '^[0-9]TM$') THEN l.team ELSE f.team END AS team
  FROM (SELECT * FROM pg_ranked WHERE rn = 1) f
  JOIN (SELECT year, player_id, team FROM pg_ranked WHERE rn_last = 1) l USING (year, player_id)
), adv AS (
  SELECT year, player_id, win_shares FROM (
    SELECT *, row_number() OVER (PARTITION BY year, player_id ORDER BY row_ord) AS rn
    FROM advanced_stats WHERE phase = 'reg_season'
  ) WHERE rn = 1
), caps AS (
  SELECT season, salary_cap FROM (
    SELECT *, row_number() OVER (PARTITION BY season ORDER BY row_ord) AS rn FROM salary_caps
  ) WHERE rn = 1
), caps_money AS (
  SELECT season,
    CASE WHEN regexp_matches(regexp_replace(replace(replace(salary_cap, '$', ''), ',', ''), '^\s+|\s+$', '', 'g'),
                             '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
         THEN CAST(regexp_replace(replace(replace(salary_cap, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE)
         ELSE 0.0 END AS salary_cap
  FROM caps
), league AS (
  SELECT year, total_teams, total_wins FROM (
    SELECT *, row_number() OVER (PARTITION BY year ORDER BY row_ord) AS rn FROM league_totals
  ) WHERE rn = 1
), base AS (
  SELECT s.year, s.player_id, p.player_name, p.age, p.team, s.salary, a.win_shares,
         c.salary_cap, l.total_teams, l.total_wins,
         CAST(l.total_teams AS DOUBLE) * c.salary_cap AS league_payroll
  FROM sal_money s
  JOIN pg p USING (year, player_id)
  JOIN adv a USING (year, player_id)
  JOIN caps_money c ON c.season = printf('%d-%02d', s.year - 1, s.year % 100)
  JOIN league l ON l.year = s.year
  WHERE l.total_teams <> 0 AND l.total_wins <> 0 AND c.salary_cap <> 0
), priced AS (
  SELECT *, league_payroll / total_wins AS win_share_price,
         CASE WHEN win_shares > 0 AND NOT isnan(win_shares) THEN salary / win_shares ELSE 0.0 END AS salary_per_win_share
  FROM base
), indexed AS (
  SELECT *, CAST(printf('%.2f', salary_per_win_share / win_share_price) AS DOUBLE) AS overpay_index FROM priced
)
SELECT year, player_id, player_name, age, team, salary, win_shares, salary_cap, total_teams, total_wins,
       league_payroll, win_share_price, salary_per_win_share, overpay_index,
       CASE WHEN overpay_index = 0 THEN 0.0
            WHEN overpay_index <= 1 THEN 5.0
            ELSE CAST(printf('%.2f', greatest(0.0, 5.0 * (1.0 - (overpay_index - 1.0) / 9.0))) AS DOUBLE) END
         AS contract_value_rating,
       CASE WHEN overpay_index <> 0 THEN (1.0 / overpay_index) * salary ELSE 0.0 END AS salary_adjusted
FROM indexed
