SELECT lesson_id, CAST(ts AS DATE) AS day, CAST(count(DISTINCT username) AS DOUBLE) AS learners FROM activity GROUP BY ALL
