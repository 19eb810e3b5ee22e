WITH points(action, points) AS (
  VALUES ('sandbox_initialized', 20), ('model_saved', 5), ('models_executed', 30), ('query_executed', 10), ('lesson_completed', 35)),
events AS (SELECT DISTINCT seq, username, lesson_id, CAST(ts AS DATE) AS day, action FROM activity),
days AS (SELECT username, lesson_id, day, CAST(sum(points) AS BIGINT) AS points FROM events JOIN points USING (action) GROUP BY ALL)
SELECT d.username, d.lesson_id, d.day, d.points,
       CAST(least(100, coalesce(any_value(s.lesson_progress), 0) + sum(e.points)) AS INTEGER) AS progress
FROM days d JOIN days e ON e.username = d.username AND e.lesson_id = d.lesson_id AND e.day <= d.day
LEFT JOIN learner_progress s ON s.username = d.username AND s.lesson_id = d.lesson_id
GROUP BY d.username, d.lesson_id, d.day, d.points
