SELECT 'learner_' || substr(sha256(username), 1, 8) AS schema_name, count(DISTINCT username) AS learners FROM learners GROUP BY 1 HAVING count(DISTINCT username) >= 2
