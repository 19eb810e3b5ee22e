WITH RECURSIVE edges AS (SELECT DISTINCT lesson_id, unnest(refs) AS parent, model_name AS child FROM lesson_models),
r(lesson_id, model, depth) AS (
  SELECT DISTINCT lesson_id, model_name, 0 FROM lesson_models
  UNION
  SELECT r.lesson_id, e.child, r.depth + 1 FROM r JOIN edges e ON e.lesson_id = r.lesson_id AND e.parent = r.model
)
SELECT m.lesson_id, m.model_name, CAST(max(r.depth) AS INTEGER) AS level
FROM lesson_models m JOIN r ON r.lesson_id = m.lesson_id AND r.model = m.model_name GROUP BY ALL
