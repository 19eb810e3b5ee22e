SELECT l.username, s.lesson_id, CASE WHEN position(' ' IN title) > 0 THEN substr(title, position(' ' IN title) + 1) ELSE title END AS name, coalesce(p.lesson_progress, 0) AS lesson_progress
FROM learners l CROSS JOIN lessons s
LEFT JOIN learner_progress p ON p.username = l.username AND p.lesson_id = s.lesson_id
