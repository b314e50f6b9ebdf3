-- uses: client_sessions
-- Per minute, the sessions that overlap it; the busiest instant is the start of a session or of the minute.
WITH s AS (SELECT epoch_us(session_start) AS a, epoch_us(session_end) AS b, row_number() OVER () AS id FROM client_sessions),
m AS (SELECT id, a, b, unnest(range(a // 60000000, b // 60000000 + 1)) AS minute FROM s),
i AS (SELECT DISTINCT minute, greatest(a, minute * 60000000) AS t FROM m),
p AS (SELECT i.minute, i.t, count(*) AS open_then FROM i JOIN m ON i.minute = m.minute AND m.a <= i.t AND m.b >= i.t GROUP BY ALL)
SELECT make_timestamptz(minute * 60000000) AS minute_start, n AS visits, peak
FROM (SELECT minute, count(*) AS n FROM m GROUP BY minute) JOIN (SELECT minute, max(open_then) AS peak FROM p GROUP BY minute) USING (minute)
