WITH events AS (SELECT DISTINCT username, lesson_id, seq, ts FROM activity),
steps AS (
  SELECT *, epoch_us(lead(ts) OVER w) - epoch_us(ts) AS onward,
         epoch_us(ts) - epoch_us(lag(ts) OVER w) AS gap
  FROM events WINDOW w AS (PARTITION BY username ORDER BY ts, seq)),
bursts AS (
  SELECT *, sum(CASE WHEN gap IS NULL OR gap > 1800000000 THEN 1 ELSE 0 END)
            OVER (PARTITION BY username ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS burst
  FROM steps)
SELECT username, lesson_id,
       sum(CASE WHEN onward <= 1800000000 THEN onward ELSE 0 END) / 60000000.0 AS active_minutes,
       count(DISTINCT burst) AS bursts
FROM bursts GROUP BY username, lesson_id
