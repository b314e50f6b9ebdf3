-- uses: suggest_players
WITH s AS (
  SELECT DISTINCT season, query_text FROM request_log WHERE route = 'autocomplete' AND query_text IS NOT NULL
    AND regexp_matches(season, '^[0-9]{4}-[0-9]{2}$')
    AND TRY_CAST(substr(season, 6, 2) AS INTEGER) = (TRY_CAST(substr(season, 1, 4) AS INTEGER) + 1) % 100
    AND TRY_CAST(substr(season, 1, 4) AS INTEGER) + 1 BETWEEN 2017 AND 2025
), hit AS (SELECT DISTINCT season, query_text FROM suggest_players)
SELECT s.season, count(*) AS searches, count(h.season) AS matched, count(h.season) / count(*) AS match_rate
FROM s LEFT JOIN hit h ON h.season = s.season AND h.query_text = s.query_text
GROUP BY s.season
