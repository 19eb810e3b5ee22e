WITH slots AS (SELECT DISTINCT username, time_bucket(INTERVAL 10 MINUTE, ts) AS slot FROM activity)
SELECT slot - to_minutes(10 * n) AS window_start, slot - to_minutes(10 * n) + INTERVAL 1 HOUR AS window_end,
  count(DISTINCT username) AS learners
FROM slots, range(6) r(n) GROUP BY ALL
