-- uses: unscorable_contracts
-- Contracts refused for missing league totals, priced by totals taken from the games played.
WITH g AS (
  SELECT year, team, max(games) AS games FROM per_game_stats
  WHERE phase = 'reg_season' AND NOT regexp_full_match(team, '[0-9]TM|TOT') GROUP BY year, team
), t AS (SELECT year, CAST(count(*) AS INTEGER) AS total_teams, sum(games) / 2 AS total_wins FROM g GROUP BY year),
s AS (SELECT year, player_id, arg_min(salary, row_ord) AS text FROM (SELECT year, player_id, row_ord, coalesce(salary, '') AS salary FROM player_salaries) GROUP BY ALL),
w AS (SELECT year, player_id, (arg_min({'v': win_shares}, row_ord)).v AS win_shares FROM advanced_stats WHERE phase = 'reg_season' GROUP BY ALL),
a AS (
  SELECT u.year, u.player_id, w.win_shares, t.total_teams, t.total_wins,
         CASE WHEN regexp_full_match(trim(translate(s.text, '$,', '')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(trim(translate(s.text, '$,', '')) AS DOUBLE) ELSE 0 END AS salary,
         t.total_teams * c.cap / t.total_wins AS win_share_price
  FROM unscorable_contracts u JOIN t USING (year) JOIN s USING (year, player_id) JOIN w USING (year, player_id)
  JOIN (SELECT CAST(left(season, 4) AS INTEGER) + 1 AS year, CAST(translate(arg_min(salary_cap, row_ord), '$,', '') AS DOUBLE) AS cap
        FROM salary_caps WHERE regexp_full_match(season, '[0-9]{4}-[0-9]{2}') GROUP BY season) c USING (year)
  WHERE u.reason = 'no_league' AND t.total_wins > 0 AND c.cap <> 0
), i AS (
  SELECT *, CASE WHEN win_shares > 0 AND NOT isnan(win_shares) THEN CAST(printf('%.2f', salary / win_shares / win_share_price) AS DOUBLE) ELSE 0 END AS overpay_index FROM a
)
SELECT year, player_id, salary, win_shares, total_teams, total_wins, win_share_price, overpay_index,
       CASE WHEN overpay_index = 0 THEN 0 WHEN overpay_index <= 1 THEN 5
            ELSE CAST(printf('%.2f', greatest(0, 5 * (1 - (overpay_index - 1) / 9))) AS DOUBLE) END AS contract_value_rating,
       CASE WHEN overpay_index <> 0 THEN (1 / overpay_index) * salary ELSE 0 END AS salary_adjusted
FROM i
