-- uses: league_context
SELECT year,
  '$' || format('{:,.2f}', salary_cap) AS salary_cap_long,
  CASE WHEN salary_cap IS NULL THEN NULL WHEN salary_cap >= 1e9 THEN '$' || printf('%.2f', salary_cap / 1e9) || 'B'
       WHEN salary_cap >= 1e6 THEN '$' || printf('%.2f', salary_cap / 1e6) || 'M'
       WHEN salary_cap >= 1e3 THEN '$' || printf('%.0f', salary_cap / 1e3) || 'K'
       ELSE '$' || printf('%.2f', salary_cap) END AS salary_cap_short,
  '$' || format('{:,.2f}', league_payroll) AS payroll_long,
  CASE WHEN league_payroll IS NULL THEN NULL WHEN league_payroll >= 1e9 THEN '$' || printf('%.2f', league_payroll / 1e9) || 'B'
       WHEN league_payroll >= 1e6 THEN '$' || printf('%.2f', league_payroll / 1e6) || 'M'
       WHEN league_payroll >= 1e3 THEN '$' || printf('%.0f', league_payroll / 1e3) || 'K'
       ELSE '$' || printf('%.2f', league_payroll) END AS payroll_short,
  '$' || format('{:,.2f}', win_share_price) AS price_long,
  CASE WHEN win_share_price IS NULL THEN NULL WHEN win_share_price >= 1e9 THEN '$' || printf('%.2f', win_share_price / 1e9) || 'B'
       WHEN win_share_price >= 1e6 THEN '$' || printf('%.2f', win_share_price / 1e6) || 'M'
       WHEN win_share_price >= 1e3 THEN '$' || printf('%.0f', win_share_price / 1e3) || 'K'
       ELSE '$' || printf('%.2f', win_share_price) END AS price_short
FROM league_context
