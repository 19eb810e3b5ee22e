WITH pts AS (SELECT lesson_id, CAST(coalesce(list_sum(list_transform(quiz, lambda q: coalesce(q.points, 0))), 0) AS BIGINT) AS points_available FROM lessons)
SELECT p.username, p.lesson_id, coalesce(pts.points_available, 0) AS points_available,
       coalesce(p.quiz_score, 0) AS quiz_score,
       CAST(coalesce(len(list_filter(json_keys(p.quiz_answers),
            lambda k: json_extract_string(p.quiz_answers, '$."' || k || '".correct') = 'true')), 0) AS INTEGER) AS questions_correct
FROM learner_progress p LEFT JOIN pts USING (lesson_id)
