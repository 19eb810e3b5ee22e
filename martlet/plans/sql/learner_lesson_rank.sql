SELECT username, lesson_id, lesson_progress,
  rank() OVER (PARTITION BY lesson_id ORDER BY lesson_progress DESC) AS rank,
  count(*) OVER (PARTITION BY lesson_id) AS learners,
  100.0 * cume_dist() OVER (PARTITION BY lesson_id ORDER BY lesson_progress) AS percentile
FROM learner_progress
