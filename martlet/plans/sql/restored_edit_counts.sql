WITH shipped AS (SELECT DISTINCT lesson_id, model_name FROM lesson_models)
SELECT e.username, e.lesson_id, count(*) FILTER (WHERE s.model_name IS NOT NULL) AS restored,
       count(*) FILTER (WHERE s.model_name IS NULL) AS ignored
FROM model_edits e LEFT JOIN shipped s USING (lesson_id, model_name) GROUP BY e.username, e.lesson_id
