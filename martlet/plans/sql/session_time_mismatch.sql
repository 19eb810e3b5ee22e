WITH s AS (SELECT session_token, created_at, try_cast(json_extract_string(session_data, '$.created_at') AS TIMESTAMP) AS json_created_at FROM login_sessions)
SELECT session_token, created_at, json_created_at, (epoch_us(created_at) - epoch_us(json_created_at)) / 1e6 AS gap_seconds
FROM s WHERE json_created_at IS NULL OR json_created_at <> created_at
