WITH stored AS (
  SELECT username, lesson_id, lesson_progress,
         coalesce(try_cast(completed_steps AS JSON)::VARCHAR[], CAST([] AS VARCHAR[])) AS steps,
         coalesce(try_cast(models_executed AS JSON)::VARCHAR[], CAST([] AS VARCHAR[])) AS models,
         queries_run, last_updated, quiz_score, quiz_answers
  FROM learner_progress
)
SELECT username, lesson_id, lesson_progress, steps AS completed_steps, models AS models_executed,
       queries_run, last_updated, quiz_score, quiz_answers FROM stored
