WITH r AS (
  SELECT nullif(regexp_extract(log, 'Running with engine (\S+)', 1), '') AS engine,
         CASE WHEN exit_code IS NOT NULL THEN exit_code = 0
              ELSE coalesce(contains(log, 'Completed successfully') OR contains(log, 'SUCCESS'), false) END AS ok
  FROM run_logs
)
SELECT engine, count(*) AS runs, count(*) FILTER (WHERE ok) AS succeeded, count(*) FILTER (WHERE NOT ok) AS failed,
       count(*) FILTER (WHERE NOT ok) / count(*) AS failure_rate
FROM r GROUP BY engine
