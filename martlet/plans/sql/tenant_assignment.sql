SELECT username, 'learner_' || substr(sha256(username), 1, 8) AS schema_name FROM learners
