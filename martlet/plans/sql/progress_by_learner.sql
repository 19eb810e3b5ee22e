SELECT username, map_from_entries(list((lesson_id, lesson_progress))) AS progress
FROM learner_progress WHERE username IN (SELECT username FROM learners) GROUP BY username
