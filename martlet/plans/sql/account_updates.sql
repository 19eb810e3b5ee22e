WITH accepted AS (
  SELECT username, max_by(email, seq) AS email, sha256(max_by(password, seq)) AS password_hash FROM signups
  WHERE coalesce(username, '') <> '' AND coalesce(email, '') <> '' AND coalesce(password, '') <> '' GROUP BY username
)
SELECT coalesce(l.username, a.username) AS username, coalesce(a.password_hash, l.password_hash) AS password_hash,
  coalesce(a.email, l.email) AS email,
  CASE WHEN l.username IS NULL THEN 'learner_' || substr(sha256(a.username), 1, 8) ELSE l.schema_name END AS schema_name,
  CASE WHEN l.username IS NULL THEN TIMESTAMP '2026-06-01 00:00:00' ELSE l.created_at END AS created_at
FROM learners l FULL JOIN accepted a ON l.username = a.username
