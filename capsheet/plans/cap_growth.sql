-- uses: league_context
SELECT year, salary_cap, prev_year,
  CASE WHEN prev_cap <> 0 THEN (salary_cap / prev_cap - 1) * 100 END AS growth_pct,
  CASE WHEN prev_real <> 0 THEN (cap_2022_dollars / prev_real - 1) * 100 END AS real_growth_pct
FROM (
  SELECT year, salary_cap, cap_2022_dollars, lag(year) OVER w AS prev_year, lag(salary_cap) OVER w AS prev_cap,
         lag(cap_2022_dollars) OVER w AS prev_real
  FROM league_context WHERE salary_cap IS NOT NULL WINDOW w AS (ORDER BY year)
)
