WITH edges AS (SELECT DISTINCT lesson_id, unnest(refs) AS parent, model_name AS child FROM lesson_models)
SELECT lesson_id, parent, child FROM edges WHERE parent IS NOT NULL
