WITH stored AS (
  SELECT username, lesson_id, lesson_progress,
         coalesce(try_cast(completed_steps AS JSON)::VARCHAR[], CAST([] AS VARCHAR[])) AS steps,
         coalesce(try_cast(models_executed AS JSON)::VARCHAR[], CAST([] AS VARCHAR[])) AS models,
         queries_run, last_updated, quiz_score, quiz_answers
  FROM learner_progress
),
e AS (SELECT username, lesson_id, unnest(steps) AS step, generate_subscripts(steps, 1) AS position FROM stored)
SELECT username, lesson_id, CAST(position AS INTEGER) AS position, step,
       (SELECT array_to_string(list_transform(generate_series(1, length(s)),
   lambda i: CASE WHEN i = 1 OR NOT regexp_matches(substr(s, i - 1, 1), '\p{L}') THEN upper(substr(s, i, 1)) ELSE lower(substr(s, i, 1)) END), '') FROM (SELECT replace(step, '_', ' ') AS s)) AS label
FROM e
