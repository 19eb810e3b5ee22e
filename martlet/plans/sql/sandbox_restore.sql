WITH pairs AS (SELECT DISTINCT username, lesson_id FROM model_edits),
shipped AS (SELECT DISTINCT lesson_id, model_name, model_sql FROM lesson_models)
SELECT p.username, p.lesson_id, m.model_name,
       CASE WHEN e.username IS NOT NULL THEN e.model_sql ELSE coalesce(m.model_sql, '') END AS model_sql,
       e.username IS NOT NULL AS restored
FROM pairs p JOIN shipped m USING (lesson_id)
LEFT JOIN model_edits e ON e.username = p.username AND e.lesson_id = p.lesson_id AND e.model_name = m.model_name
