WITH u AS (SELECT DISTINCT username FROM learners),
p AS (SELECT username IN (SELECT username FROM u) AS kept FROM learner_progress),
s AS (SELECT coalesce(json_extract_string(session_data, '$.username') IN (SELECT username FROM u), false) AS kept FROM login_sessions),
e AS (SELECT username IN (SELECT username FROM u) AS kept FROM model_edits)
SELECT 'learner_progress' AS table_name, count(*) FILTER (WHERE kept) AS rows_kept, count(*) FILTER (WHERE NOT kept) AS rows_removed FROM p
UNION ALL SELECT 'login_sessions', count(*) FILTER (WHERE kept), count(*) FILTER (WHERE NOT kept) FROM s
UNION ALL SELECT 'model_edits', count(*) FILTER (WHERE kept), count(*) FILTER (WHERE NOT kept) FROM e
