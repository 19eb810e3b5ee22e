SELECT username, username IN (SELECT username FROM learner_progress WHERE lesson_progress > 0) AS has_progress FROM learners
