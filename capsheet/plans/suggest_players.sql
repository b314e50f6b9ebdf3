-- uses: ingest_rosters
-- First ten roster names (file order) of the search's season containing the typed text.
WITH s AS (
  SELECT DISTINCT season, query_text FROM request_log WHERE route = 'autocomplete' AND query_text IS NOT NULL
), y AS (
  SELECT season, query_text, TRY_CAST(substr(season, 1, 4) AS INTEGER) + 1 AS year FROM s
  WHERE regexp_matches(season, '^[0-9]{4}-[0-9]{2}$')
    AND TRY_CAST(substr(season, 6, 2) AS INTEGER) = (TRY_CAST(substr(season, 1, 4) AS INTEGER) + 1) % 100
    AND TRY_CAST(substr(season, 1, 4) AS INTEGER) + 1 BETWEEN 2017 AND 2025
), m AS (
  SELECT y.season, y.query_text, r.player_name, r.line_no,
         row_number() OVER (PARTITION BY y.season, y.query_text ORDER BY r.line_no) AS position
  FROM y JOIN ingest_rosters r ON r.year = y.year AND strpos(lower(r.player_name), lower(y.query_text)) > 0
)
SELECT season, query_text, CAST(position AS INTEGER) AS position, player_name, line_no FROM m WHERE position <= 10
