WITH failed AS (
  SELECT run_id, username, lesson_id, model, started_at FROM run_logs
  WHERE CASE WHEN exit_code IS NOT NULL THEN exit_code <> 0
             ELSE NOT coalesce(contains(log, 'Completed successfully') OR contains(log, 'SUCCESS'), false) END
)
SELECT f.run_id, f.username, f.lesson_id, f.model, f.started_at, s.seq AS saved_seq, s.ts AS saved_at, s.model_file AS saved_file
FROM failed f LEFT JOIN LATERAL (
  SELECT seq, ts, model_file FROM activity a
  WHERE a.action = 'model_saved' AND a.username = f.username AND a.lesson_id = f.lesson_id AND a.ts <= f.started_at
  ORDER BY ts DESC, seq DESC LIMIT 1) s ON true
