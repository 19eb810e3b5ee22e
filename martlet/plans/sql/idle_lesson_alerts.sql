WITH moments AS (
  SELECT DISTINCT username, lesson_id, ts FROM activity
), spells AS (
  SELECT username, lesson_id, ts AS idle_since,
    coalesce(lead(ts) OVER (PARTITION BY username, lesson_id ORDER BY ts), (SELECT max(ts) FROM activity)) AS until
  FROM moments
), completed AS (
  SELECT username, lesson_id, min(ts) AS done_at FROM activity WHERE action = 'lesson_completed' GROUP BY ALL
)
SELECT username, lesson_id, idle_since, idle_since + INTERVAL 14 DAY AS alert_at
FROM spells LEFT JOIN completed USING (username, lesson_id)
WHERE until >= idle_since + INTERVAL 14 DAY AND (done_at IS NULL OR idle_since < done_at)
