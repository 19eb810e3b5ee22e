SELECT CAST(ts AS DATE) AS day, lesson_id, action, count(DISTINCT seq) AS events FROM activity GROUP BY ALL
