WITH ev AS (SELECT DISTINCT seq, username, lesson_id, ts FROM activity),
f AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch_us(ts) - epoch_us(lag(ts) OVER w) > 1800000000 THEN 1 ELSE 0 END AS new_burst
      FROM ev WINDOW w AS (PARTITION BY username ORDER BY ts, seq)),
b AS (SELECT *, sum(new_burst) OVER (PARTITION BY username ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS burst FROM f)
SELECT username, min(ts) AS burst_start, max(ts) AS burst_end, count(*) AS events, count(DISTINCT lesson_id) AS lessons
FROM b GROUP BY username, burst
