-- uses: first_salary, league_context
WITH p AS (
  SELECT year, count(*) AS players, CAST(sum(CAST(salary_amount AS DECIMAL(38, 6))) AS DOUBLE) AS actual_payroll
  FROM first_salary GROUP BY year
)
SELECT p.year, p.players, p.actual_payroll, l.league_payroll, l.league_payroll - p.actual_payroll AS payroll_gap,
       CASE WHEN l.league_payroll = 0 THEN NULL ELSE p.actual_payroll / l.league_payroll END AS actual_share
FROM p LEFT JOIN league_context l USING (year)
