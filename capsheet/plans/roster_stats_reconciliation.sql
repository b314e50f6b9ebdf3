-- uses: ingest_rosters
WITH r AS (SELECT DISTINCT year, player_id FROM ingest_rosters WHERE player_id IS NOT NULL AND year BETWEEN 2016 AND 2025),
s AS (SELECT DISTINCT year, player_id FROM per_game_stats WHERE phase = 'reg_season' AND year BETWEEN 2016 AND 2025)
SELECT year, player_id, 'roster_only' AS side FROM (SELECT * FROM r EXCEPT SELECT * FROM s)
UNION ALL
SELECT year, player_id, 'stats_only' FROM (SELECT * FROM s EXCEPT SELECT * FROM r)
