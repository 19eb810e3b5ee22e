SELECT lesson_id, model, coalesce(nullif(lower(regexp_extract(log, '(?i)(\p{L}+) error in model', 1)), ''), 'unknown') AS cause,
       count(*) AS runs, count(DISTINCT username) AS learners, max(started_at) AS last_started
FROM run_logs
WHERE CASE WHEN exit_code IS NULL THEN NOT coalesce(contains(log, 'Completed successfully') OR contains(log, 'SUCCESS'), false)
           ELSE exit_code <> 0 END
GROUP BY ALL
