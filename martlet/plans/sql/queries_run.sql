WITH ev AS (SELECT DISTINCT seq, username, lesson_id FROM activity WHERE action = 'query_executed')
SELECT username, lesson_id, count(*) AS queries FROM ev GROUP BY username, lesson_id
