SELECT s.session_token, l.username, l.schema_name, s.created_at
FROM login_sessions s JOIN learners l ON l.username = json_extract_string(s.session_data, '$.username')
WHERE s.created_at > TIMESTAMP '2026-06-01 00:00:00' - INTERVAL 1 DAY
