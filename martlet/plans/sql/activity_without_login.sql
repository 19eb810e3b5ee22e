WITH logins AS (
  SELECT json_extract_string(session_data, '$.username') AS username, created_at FROM login_sessions
)
SELECT DISTINCT a.seq, a.username, a.lesson_id, a.ts, a.action,
  coalesce(a.ts >= (SELECT min(created_at) FROM login_sessions) + INTERVAL 24 HOUR, false) AS logins_kept
FROM activity a
WHERE NOT EXISTS (SELECT 1 FROM logins l WHERE l.username = a.username
                  AND a.ts >= l.created_at AND a.ts < l.created_at + INTERVAL 24 HOUR)
