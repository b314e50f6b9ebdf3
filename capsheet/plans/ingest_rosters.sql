-- Roster lines split at the first comma, trimmed, header and empty names dropped.
WITH p AS (
  SELECT CAST(regexp_extract(file_name, '^([0-9]+)', 1) AS INTEGER) AS year, line_no,
    regexp_replace(CASE WHEN strpos(line, ',') > 0 THEN substr(line, 1, strpos(line, ',') - 1) ELSE line END, '^\s+|\s+$', '', 'g') AS player_name,
    CASE WHEN strpos(line, ',') > 0 THEN regexp_replace(substr(line, strpos(line, ',') + 1), '^\s+|\s+$', '', 'g') END AS player_id
  FROM roster_lines WHERE line_no <> 0
)
SELECT * FROM p WHERE player_name <> ''
