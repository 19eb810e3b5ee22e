SELECT * FROM login_sessions WHERE created_at > TIMESTAMP '2026-06-01 00:00:00' - INTERVAL 1 DAY
