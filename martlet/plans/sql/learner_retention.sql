WITH weeks AS (SELECT DISTINCT username, CAST(date_trunc('week', ts) AS DATE) AS week FROM activity),
cohorts AS (SELECT username, min(week) AS cohort_week FROM weeks GROUP BY username),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY cohort_week),
numbers AS (SELECT CAST(unnest(range(0, (SELECT date_diff('day', min(week), max(week)) // 7 + 1 FROM weeks))) AS INTEGER) AS week_number)
SELECT s.cohort_week, n.week_number, count(w.username) AS learners, s.cohort_size, count(w.username) / s.cohort_size AS share
FROM sizes s JOIN numbers n ON s.cohort_week + 7 * n.week_number <= (SELECT max(week) FROM weeks)
JOIN cohorts c ON c.cohort_week = s.cohort_week
LEFT JOIN weeks w ON w.username = c.username AND w.week = s.cohort_week + 7 * n.week_number
GROUP BY s.cohort_week, n.week_number, s.cohort_size
