-- uses: first_salary, league_context
SELECT f.year, f.player_id, f.salary_amount,
  CASE WHEN l.salary_cap <> 0 THEN f.salary_amount / l.salary_cap END AS cap_fraction,
  CASE WHEN l.salary_cap <> 0 THEN f.salary_amount * l.cap_2022_dollars / l.salary_cap END AS real_salary
FROM first_salary f LEFT JOIN league_context l USING (year)
