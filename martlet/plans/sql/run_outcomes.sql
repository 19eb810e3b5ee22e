SELECT run_id, CASE WHEN exit_code IS NOT NULL THEN exit_code = 0 ELSE coalesce(contains(log, 'Completed successfully') OR contains(log, 'SUCCESS'), false) END AS succeeded FROM run_logs
