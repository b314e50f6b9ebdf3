-- Playoff per-game rows of seasons 2016 to 2025, unchanged, copies included.
SELECT * FROM per_game_stats WHERE year BETWEEN 2016 AND 2025 AND phase = 'playoffs'
