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
), steps AS (SELECT username, lesson_id, list(step ORDER BY first_seq) AS steps FROM step_first GROUP BY ALL),
models_list AS (SELECT username, lesson_id, list(model ORDER BY first_seq, first_pos) AS models FROM model_first GROUP BY ALL)
SELECT t.username, t.lesson_id, coalesce(s.steps, CAST([] AS VARCHAR[])) AS steps
FROM totals t LEFT JOIN steps s USING (username, lesson_id)
