WITH RECURSIVE sandboxes AS (SELECT DISTINCT username, lesson_id FROM model_edits),
shipped AS (SELECT DISTINCT lesson_id, model_name, model_sql FROM lesson_models),
models AS (
  SELECT s.username, s.lesson_id, m.model_name, coalesce(e.model_sql, m.model_sql, '') AS text
  FROM sandboxes s JOIN shipped m USING (lesson_id)
  LEFT JOIN model_edits e ON e.username = s.username AND e.lesson_id = s.lesson_id AND e.model_name = m.model_name),
parents AS (
  SELECT DISTINCT username, lesson_id, model_name,
         unnest(regexp_extract_all(text, '(?:^|[^\p{L}\p{N}_])ref\(\s*''([^'']*)''\s*\)', 1)
                || regexp_extract_all(text, '(?:^|[^\p{L}\p{N}_])ref\(\s*"([^"]*)"\s*\)', 1)) AS parent
  FROM models),
-- Everything that a model stands on, itself only where it is part of a cycle.
below AS (
  SELECT username, lesson_id, model_name, parent FROM parents
  UNION
  SELECT b.username, b.lesson_id, b.model_name, p.parent
  FROM below b JOIN parents p ON p.username = b.username AND p.lesson_id = b.lesson_id AND p.model_name = b.parent),
faults AS (
  SELECT m.username, m.lesson_id, m.model_name, trim(m.text, E' \t\r\n') = '' AS blank,
         EXISTS (SELECT 1 FROM parents p WHERE p.username = m.username AND p.lesson_id = m.lesson_id AND p.model_name = m.model_name
                 AND NOT EXISTS (SELECT 1 FROM shipped s WHERE s.lesson_id = p.lesson_id AND s.model_name = p.parent)) AS missing,
         EXISTS (SELECT 1 FROM below b WHERE b.username = m.username AND b.lesson_id = m.lesson_id AND b.model_name = m.model_name
                 AND b.parent = m.model_name) AS circular
  FROM models m),
blocked AS (
  SELECT DISTINCT b.username, b.lesson_id, b.model_name FROM below b JOIN faults f
  ON f.username = b.username AND f.lesson_id = b.lesson_id AND f.model_name = b.parent AND (f.blank OR f.missing OR f.circular))
SELECT f.username, f.lesson_id, f.model_name, NOT (blank OR missing OR circular OR b.username IS NOT NULL) AS buildable,
       CASE WHEN blank THEN 'empty' WHEN missing THEN 'missing_parent' WHEN circular OR b.username IS NOT NULL THEN 'blocked' END AS problem
FROM faults f LEFT JOIN blocked b ON b.username = f.username AND b.lesson_id = f.lesson_id AND b.model_name = f.model_name
