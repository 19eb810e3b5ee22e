WITH a AS (
SELECT 'learners' AS table_name, (SELECT count(*) FROM learners WHERE username IS NULL) AS null_keys,
       (SELECT count(*) FROM (SELECT username FROM learners WHERE username IS NOT NULL GROUP BY ALL HAVING count(*) > 1)) AS duplicate_keys
UNION ALL
SELECT 'learner_progress' AS table_name, (SELECT count(*) FROM learner_progress WHERE username IS NULL OR lesson_id IS NULL) AS null_keys,
       (SELECT count(*) FROM (SELECT username, lesson_id FROM learner_progress WHERE username IS NOT NULL AND lesson_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1)) AS duplicate_keys
UNION ALL
SELECT 'login_sessions' AS table_name, (SELECT count(*) FROM login_sessions WHERE session_token IS NULL) AS null_keys,
       (SELECT count(*) FROM (SELECT session_token FROM login_sessions WHERE session_token IS NOT NULL GROUP BY ALL HAVING count(*) > 1)) AS duplicate_keys
UNION ALL
SELECT 'model_edits' AS table_name, (SELECT count(*) FROM model_edits WHERE username IS NULL OR lesson_id IS NULL OR model_name IS NULL) AS null_keys,
       (SELECT count(*) FROM (SELECT username, lesson_id, model_name FROM model_edits WHERE username IS NOT NULL AND lesson_id IS NOT NULL AND model_name IS NOT NULL GROUP BY ALL HAVING count(*) > 1)) AS duplicate_keys)
SELECT table_name, null_keys, duplicate_keys, null_keys = 0 AND duplicate_keys = 0 AS passed FROM a
