WITH RECURSIVE models AS (SELECT DISTINCT lesson_id, model_name FROM lesson_models),
edges AS (
  SELECT DISTINCT e.lesson_id, e.parent, e.child
  FROM (SELECT lesson_id, unnest(refs) AS parent, model_name AS child FROM lesson_models) e
  JOIN models m ON m.lesson_id = e.lesson_id AND m.model_name = e.parent
),
built AS (
  SELECT username, lesson_id, model AS model_name, max(started_at) AS last_success FROM run_logs
  WHERE CASE WHEN exit_code IS NOT NULL THEN exit_code = 0
             ELSE coalesce(contains(log, 'Completed successfully') OR contains(log, 'SUCCESS'), false) END
  GROUP BY ALL
),
state AS (
  SELECT s.username, s.lesson_id, m.model_name, b.last_success,
    CASE WHEN b.last_success IS NULL THEN 'never_built' WHEN e.last_updated > b.last_success THEN 'edited' END AS own
  FROM (SELECT username, lesson_id FROM model_edits UNION SELECT username, lesson_id FROM run_logs) s
  JOIN models m USING (lesson_id)
  LEFT JOIN built b USING (username, lesson_id, model_name)
  LEFT JOIN (SELECT DISTINCT username, lesson_id, model_name, last_updated FROM model_edits) e USING (username, lesson_id, model_name)
),
outdated(username, lesson_id, model_name) AS (
  SELECT username, lesson_id, model_name FROM state WHERE own IS NOT NULL
  UNION
  SELECT c.username, c.lesson_id, c.model_name FROM state c JOIN edges e ON e.lesson_id = c.lesson_id AND e.child = c.model_name
  JOIN state p ON p.username = c.username AND p.lesson_id = c.lesson_id AND p.model_name = e.parent WHERE p.last_success > c.last_success
  UNION
  SELECT o.username, o.lesson_id, e.child FROM outdated o JOIN edges e ON e.lesson_id = o.lesson_id AND e.parent = o.model_name
)
SELECT username, lesson_id, model_name, last_success, coalesce(own, CASE WHEN o.username IS NOT NULL THEN 'parent' END) AS reason
FROM state LEFT JOIN outdated o USING (username, lesson_id, model_name)
