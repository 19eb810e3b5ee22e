SELECT lesson_id, model, count(*) AS runs, count(*) FILTER (WHERE CASE WHEN exit_code IS NOT NULL THEN exit_code = 0 ELSE coalesce(contains(log, 'Completed successfully') OR contains(log, 'SUCCESS'), false) END) AS succeeded,
       count(*) FILTER (WHERE NOT (CASE WHEN exit_code IS NOT NULL THEN exit_code = 0 ELSE coalesce(contains(log, 'Completed successfully') OR contains(log, 'SUCCESS'), false) END)) AS failed FROM run_logs GROUP BY lesson_id, model
