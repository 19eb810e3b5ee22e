SELECT 'shop_orders' AS table_name, count(*) AS rows, 6 AS columns, coalesce(sum(coalesce(CASE WHEN order_id IS NOT NULL THEN 8 END, 0) + coalesce(strlen(customer_name), 0) + coalesce(CASE WHEN customer_id IS NOT NULL THEN 8 END, 0) + coalesce(strlen(order_date), 0) + coalesce(CASE WHEN amount IS NOT NULL THEN 8 END, 0) + coalesce(strlen(status), 0)), 0) / 1024.0 AS kb FROM shop_orders
UNION ALL
SELECT 'cafe_orders' AS table_name, count(*) AS rows, 6 AS columns, coalesce(sum(coalesce(CASE WHEN order_id IS NOT NULL THEN 8 END, 0) + coalesce(CASE WHEN customer_id IS NOT NULL THEN 8 END, 0) + coalesce(strlen(order_date), 0) + coalesce(strlen(store_location), 0) + coalesce(CASE WHEN amount IS NOT NULL THEN 8 END, 0) + coalesce(strlen(status), 0)), 0) / 1024.0 AS kb FROM cafe_orders
UNION ALL
SELECT 'cafe_customers' AS table_name, count(*) AS rows, 5 AS columns, coalesce(sum(coalesce(CASE WHEN customer_id IS NOT NULL THEN 8 END, 0) + coalesce(strlen(customer_name), 0) + coalesce(strlen(region), 0) + coalesce(strlen(join_date), 0) + coalesce(CASE WHEN loyalty_points IS NOT NULL THEN 8 END, 0)), 0) / 1024.0 AS kb FROM cafe_customers
UNION ALL
SELECT 'learners' AS table_name, count(*) AS rows, 5 AS columns, coalesce(sum(coalesce(strlen(username), 0) + coalesce(strlen(password_hash), 0) + coalesce(strlen(email), 0) + coalesce(strlen(schema_name), 0) + coalesce(CASE WHEN created_at IS NOT NULL THEN 8 END, 0)), 0) / 1024.0 AS kb FROM learners
UNION ALL
SELECT 'learner_progress' AS table_name, count(*) AS rows, 9 AS columns, coalesce(sum(coalesce(strlen(username), 0) + coalesce(strlen(lesson_id), 0) + coalesce(CASE WHEN lesson_progress IS NOT NULL THEN 4 END, 0) + coalesce(strlen(completed_steps), 0) + coalesce(strlen(models_executed), 0) + coalesce(CASE WHEN queries_run IS NOT NULL THEN 4 END, 0) + coalesce(CASE WHEN last_updated IS NOT NULL THEN 8 END, 0) + coalesce(CASE WHEN quiz_score IS NOT NULL THEN 4 END, 0) + coalesce(strlen(quiz_answers), 0)), 0) / 1024.0 AS kb FROM learner_progress
UNION ALL
SELECT 'activity' AS table_name, count(*) AS rows, 7 AS columns, coalesce(sum(coalesce(strlen(username), 0) + coalesce(strlen(lesson_id), 0) + coalesce(CASE WHEN seq IS NOT NULL THEN 8 END, 0) + coalesce(CASE WHEN ts IS NOT NULL THEN 8 END, 0) + coalesce(strlen(action), 0) + coalesce(strlen(model_file), 0) + coalesce(list_sum(list_transform(models, lambda x: coalesce(strlen(x), 0))), 0)), 0) / 1024.0 AS kb FROM activity
UNION ALL
SELECT 'login_sessions' AS table_name, count(*) AS rows, 3 AS columns, coalesce(sum(coalesce(strlen(session_token), 0) + coalesce(strlen(session_data), 0) + coalesce(CASE WHEN created_at IS NOT NULL THEN 8 END, 0)), 0) / 1024.0 AS kb FROM login_sessions
UNION ALL
SELECT 'model_edits' AS table_name, count(*) AS rows, 5 AS columns, coalesce(sum(coalesce(strlen(username), 0) + coalesce(strlen(lesson_id), 0) + coalesce(strlen(model_name), 0) + coalesce(strlen(model_sql), 0) + coalesce(CASE WHEN last_updated IS NOT NULL THEN 8 END, 0)), 0) / 1024.0 AS kb FROM model_edits
UNION ALL
SELECT 'signups' AS table_name, count(*) AS rows, 5 AS columns, coalesce(sum(coalesce(CASE WHEN seq IS NOT NULL THEN 8 END, 0) + coalesce(strlen(username), 0) + coalesce(strlen(email), 0) + coalesce(strlen(password), 0) + coalesce(strlen(confirm_password), 0)), 0) / 1024.0 AS kb FROM signups
UNION ALL
SELECT 'run_logs' AS table_name, count(*) AS rows, 7 AS columns, coalesce(sum(coalesce(CASE WHEN run_id IS NOT NULL THEN 8 END, 0) + coalesce(strlen(username), 0) + coalesce(strlen(lesson_id), 0) + coalesce(strlen(model), 0) + coalesce(CASE WHEN started_at IS NOT NULL THEN 8 END, 0) + coalesce(strlen(log), 0) + coalesce(CASE WHEN exit_code IS NOT NULL THEN 4 END, 0)), 0) / 1024.0 AS kb FROM run_logs
UNION ALL
SELECT 'lessons' AS table_name, count(*) AS rows, 6 AS columns, coalesce(sum(coalesce(strlen(lesson_id), 0) + coalesce(strlen(title), 0) + coalesce(strlen(description), 0) + coalesce(strlen(model_dir), 0) + coalesce(CASE WHEN expected_min IS NOT NULL THEN 4 END, 0) + coalesce(list_sum(list_transform(quiz, lambda x: coalesce(coalesce(strlen(x.question_id), 0) + coalesce(CASE WHEN x.points IS NOT NULL THEN 4 END, 0), 0))), 0)), 0) / 1024.0 AS kb FROM lessons
UNION ALL
SELECT 'lesson_models' AS table_name, count(*) AS rows, 5 AS columns, coalesce(sum(coalesce(strlen(lesson_id), 0) + coalesce(strlen(model_name), 0) + coalesce(strlen(materialized), 0) + coalesce(list_sum(list_transform(refs, lambda x: coalesce(strlen(x), 0))), 0) + coalesce(strlen(model_sql), 0)), 0) / 1024.0 AS kb FROM lesson_models
