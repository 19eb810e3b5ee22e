WITH stored AS (
  SELECT username, lesson_id, lesson_progress,
         coalesce(try_cast(completed_steps AS JSON)::VARCHAR[], CAST([] AS VARCHAR[])) AS steps,
         coalesce(try_cast(models_executed AS JSON)::VARCHAR[], CAST([] AS VARCHAR[])) AS models,
         queries_run, last_updated, quiz_score, quiz_answers
  FROM learner_progress
)
SELECT l.lesson_id, count(s.username) AS learners_started,
       count(s.username) FILTER (WHERE list_contains(s.steps, 'lesson_completed')) AS learners_completed,
       avg(s.lesson_progress) AS avg_progress
FROM lessons l LEFT JOIN stored s USING (lesson_id) GROUP BY l.lesson_id
