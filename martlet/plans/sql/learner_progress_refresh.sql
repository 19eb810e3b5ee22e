WITH ev AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY seq) AS _rn FROM activity) WHERE _rn = 1),
counted AS (
  SELECT username, lesson_id, seq, ts, action, models,
         CASE action WHEN 'sandbox_initialized' THEN 20 WHEN 'model_saved' THEN 5 WHEN 'models_executed' THEN 30
                     WHEN 'query_executed' THEN 10 WHEN 'lesson_completed' THEN 35 END AS points,
         CASE WHEN action = 'model_saved' THEN 'model_saved_' || model_file ELSE action END AS step
  FROM ev WHERE action IN ('sandbox_initialized', 'model_saved', 'models_executed', 'query_executed', 'lesson_completed')
),
totals AS (
  SELECT username, lesson_id, sum(points) AS points, count(*) FILTER (WHERE action = 'query_executed') AS queries,
         max(ts) AS last_ts, bool_or(action = 'models_executed') AS ran_models
  FROM counted GROUP BY username, lesson_id
),
step_first AS (SELECT username, lesson_id, step, min(seq) AS first_seq FROM counted WHERE step IS NOT NULL GROUP BY ALL),
model_rows AS (
  SELECT username, lesson_id, seq, unnest(models) AS model, generate_subscripts(models, 1) AS pos
  FROM counted WHERE action = 'models_executed' AND models IS NOT NULL
),
model_first AS (
  SELECT username, lesson_id, model, seq AS first_seq, pos AS first_pos FROM (
    SELECT *, row_number() OVER (PARTITION BY username, lesson_id, model ORDER BY seq, pos) AS _rn
    FROM model_rows WHERE model IS NOT NULL) WHERE _rn = 1
), stored AS (
  SELECT username, lesson_id, lesson_progress,
         coalesce(try_cast(completed_steps AS JSON)::VARCHAR[], CAST([] AS VARCHAR[])) AS steps,
         coalesce(try_cast(models_executed AS JSON)::VARCHAR[], CAST([] AS VARCHAR[])) AS models,
         queries_run, last_updated, quiz_score, quiz_answers
  FROM learner_progress
),
new_steps AS (
  SELECT f.username, f.lesson_id, list(f.step ORDER BY f.first_seq) AS steps
  FROM step_first f LEFT JOIN stored s USING (username, lesson_id)
  WHERE s.username IS NULL OR NOT list_contains(s.steps, f.step) GROUP BY ALL
),
new_models AS (
  SELECT f.username, f.lesson_id, list(f.model ORDER BY f.first_seq, f.first_pos) AS models
  FROM model_first f LEFT JOIN stored s USING (username, lesson_id)
  WHERE s.username IS NULL OR NOT list_contains(s.models, f.model) GROUP BY ALL
),
refreshed AS (
  SELECT coalesce(s.username, t.username) AS username, coalesce(s.lesson_id, t.lesson_id) AS lesson_id,
         CAST(CASE WHEN t.username IS NULL THEN s.lesson_progress
                   ELSE least(100, coalesce(s.lesson_progress, 0) + t.points) END AS INTEGER) AS lesson_progress,
         list_concat(coalesce(s.steps, CAST([] AS VARCHAR[])), coalesce(ns.steps, CAST([] AS VARCHAR[]))) AS completed_steps,
         list_concat(coalesce(s.models, CAST([] AS VARCHAR[])), coalesce(nm.models, CAST([] AS VARCHAR[]))) AS models_executed,
         CAST(coalesce(s.queries_run, 0) + coalesce(t.queries, 0) AS INTEGER) AS queries_run,
         coalesce(t.last_ts, s.last_updated) AS last_updated,
         s.quiz_score, s.quiz_answers,
         s.username IS NOT NULL AS found, t.username IS NOT NULL AS touched,
         s.lesson_progress AS old_progress, s.steps AS old_steps, s.models AS old_models,
         s.queries_run AS old_queries, s.last_updated AS old_last_updated
  FROM stored s
  FULL OUTER JOIN totals t ON s.username = t.username AND s.lesson_id = t.lesson_id
  LEFT JOIN new_steps ns ON ns.username = coalesce(s.username, t.username) AND ns.lesson_id = coalesce(s.lesson_id, t.lesson_id)
  LEFT JOIN new_models nm ON nm.username = coalesce(s.username, t.username) AND nm.lesson_id = coalesce(s.lesson_id, t.lesson_id)
)
SELECT username, lesson_id, lesson_progress, completed_steps, models_executed, queries_run, last_updated, quiz_score, quiz_answers
FROM refreshed
