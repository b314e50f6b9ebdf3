-- uses: league_context
WITH sal AS (
  SELECT year, player_id,
    CASE WHEN regexp_matches(regexp_replace(replace(replace(salary, '$', ''), ',', ''), '^\s+|\s+$', '', 'g'),
                             '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
         THEN CAST(regexp_replace(replace(replace(salary, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE)
         ELSE 0.0 END AS salary
  FROM (SELECT *, row_number() OVER (PARTITION BY year, player_id ORDER BY row_ord) AS rn FROM player_salaries) WHERE rn = 1
), adv AS (
  SELECT year, player_id, win_shares FROM (
    SELECT *, row_number() OVER (PARTITION BY year, player_id ORDER BY row_ord) AS rn
    FROM advanced_stats WHERE phase = 'reg_season') WHERE rn = 1
), j AS (
  SELECT s.player_id, s.year, s.salary,
         CASE WHEN a.player_id IS NULL THEN 0.0 ELSE a.win_shares END AS win_shares,
         CASE WHEN a.win_shares > 0 AND NOT isnan(a.win_shares) THEN s.salary / a.win_shares END AS salary_per_win_share,
         l.win_share_price
  FROM sal s LEFT JOIN adv a USING (year, player_id) LEFT JOIN league_context l USING (year)
), i AS (
  SELECT *, CASE WHEN salary_per_win_share IS NOT NULL AND win_share_price IS NOT NULL
                 THEN CAST(printf('%.2f', salary_per_win_share / win_share_price) AS DOUBLE) END AS overpay_index
  FROM j
)
SELECT player_id, year, printf('%d-%02d', year - 1, year % 100) AS season, salary, win_shares, salary_per_win_share,
       overpay_index,
       CASE WHEN overpay_index IS NULL THEN 0.0 WHEN overpay_index = 0 THEN 0.0 WHEN overpay_index <= 1 THEN 5.0
            ELSE CAST(printf('%.2f', greatest(0.0, 5.0 * (1.0 - (overpay_index - 1.0) / 9.0))) AS DOUBLE) END
         AS contract_value_rating
FROM i
