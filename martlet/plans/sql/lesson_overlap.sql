WITH active AS (SELECT DISTINCT username, lesson_id FROM activity),
lessons_seen AS (SELECT DISTINCT lesson_id FROM active)
SELECT a.lesson_id AS lesson_a, b.lesson_id AS lesson_b,
  (SELECT count(*) FROM active x JOIN active y USING (username)
   WHERE x.lesson_id = a.lesson_id AND y.lesson_id = b.lesson_id)::DOUBLE AS learners_both,
  (SELECT count(DISTINCT username) FROM active x WHERE x.lesson_id IN (a.lesson_id, b.lesson_id))::DOUBLE AS learners_either
FROM lessons_seen a JOIN lessons_seen b ON a.lesson_id < b.lesson_id
