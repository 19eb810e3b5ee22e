SELECT * FROM (VALUES
 ('replayed', (SELECT count(*) - count(DISTINCT seq) FROM activity)),
 ('unknown_user', (SELECT count(*) FROM activity WHERE username NOT IN (SELECT username FROM learners))),
 ('unknown_lesson', (SELECT count(*) FROM activity WHERE lesson_id NOT IN (SELECT lesson_id FROM lessons))),
 ('other_action', (SELECT count(*) FROM activity WHERE action NOT IN ('sandbox_initialized', 'model_saved', 'models_executed', 'query_executed', 'lesson_completed'))),
 ('save_without_file', (SELECT count(*) FROM activity WHERE action = 'model_saved' AND model_file IS NULL)),
 ('run_without_models', (SELECT count(*) FROM activity WHERE action = 'models_executed' AND coalesce(len(models), 0) = 0))
) AS t(rule, rows)
