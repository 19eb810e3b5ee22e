WITH judged AS (
  SELECT seq, username, email, password,
    CASE WHEN username IS NULL OR username = '' OR email IS NULL OR email = '' OR password IS NULL OR password = ''
              OR confirm_password IS NULL OR confirm_password = '' THEN 'missing_field'
         WHEN length(password) < 6 THEN 'short_password'
         WHEN password <> confirm_password THEN 'password_mismatch'
         WHEN NOT contains(email, '@') OR NOT contains(email, '.') THEN 'invalid_email' END AS form
  FROM signups
),
firsts AS (SELECT username, min(seq) AS first_seq FROM judged WHERE form IS NULL GROUP BY username),
validated AS (
  SELECT j.seq, j.username, j.email, j.password,
    CASE WHEN j.form IS NOT NULL THEN j.form
         WHEN j.username IN (SELECT username FROM learners) OR j.seq <> f.first_seq THEN 'username_taken' END AS reason
  FROM judged j LEFT JOIN firsts f USING (username)
)
SELECT seq, username, email, 'learner_' || substr(sha256(username), 1, 8) AS schema_name FROM validated WHERE reason IS NULL
