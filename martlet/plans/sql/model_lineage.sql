WITH RECURSIVE edges AS (SELECT DISTINCT lesson_id, unnest(refs) AS parent, model_name AS child FROM lesson_models),
r(lesson_id, root, model, depth) AS (
  SELECT DISTINCT lesson_id, model_name, model_name, 0 FROM lesson_models WHERE starts_with(model_name, 'stg_')
  UNION
  SELECT r.lesson_id, r.root, e.child, r.depth + 1 FROM r JOIN edges e ON e.lesson_id = r.lesson_id AND e.parent = r.model
)
SELECT lesson_id, root, model, CAST(min(depth) AS INTEGER) AS depth FROM r GROUP BY ALL
