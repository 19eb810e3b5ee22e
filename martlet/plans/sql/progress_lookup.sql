WITH stored AS (
  SELECT username, lesson_id, lesson_progress,
         coalesce(try_cast(completed_steps AS JSON)::VARCHAR[], CAST([] AS VARCHAR[])) AS steps,
         coalesce(try_cast(models_executed AS JSON)::VARCHAR[], CAST([] AS VARCHAR[])) AS models,
         queries_run, last_updated, quiz_score, quiz_answers
  FROM learner_progress
),
pairs AS (SELECT DISTINCT username, lesson_id FROM activity)
SELECT p.username, p.lesson_id, s.username IS NOT NULL AS found,
       coalesce(s.lesson_progress, 0) AS lesson_progress,
       coalesce(s.steps, CAST([] AS VARCHAR[])) AS completed_steps,
       coalesce(s.models, CAST([] AS VARCHAR[])) AS models_executed,
       coalesce(s.queries_run, 0) AS queries_run, s.last_updated
FROM pairs p LEFT JOIN stored s USING (username, lesson_id)
