SELECT username, schema_name AS stored_schema, 'learner_' || substr(sha256(username), 1, 8) AS computed_schema FROM learners WHERE schema_name IS DISTINCT FROM 'learner_' || substr(sha256(username), 1, 8)
