WITH steps(action, step_order) AS (
  VALUES ('sandbox_initialized', 1), ('model_saved', 2), ('models_executed', 3),
         ('query_executed', 4), ('lesson_completed', 5)
),
active AS (SELECT lesson_id, count(DISTINCT username) AS active_learners FROM activity GROUP BY lesson_id),
reached AS (SELECT lesson_id, action, count(DISTINCT username) AS learners FROM activity GROUP BY ALL)
SELECT a.lesson_id, s.step_order, s.action, coalesce(r.learners, 0) AS learners,
       coalesce(r.learners, 0) / a.active_learners AS share
FROM active a CROSS JOIN steps s
LEFT JOIN reached r ON r.lesson_id = a.lesson_id AND r.action = s.action
