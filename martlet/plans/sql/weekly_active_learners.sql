SELECT period, date_trunc(period, ts)::DATE AS period_start, count(DISTINCT username)::DOUBLE AS learners
FROM activity, (VALUES ('week'), ('month')) p(period) GROUP BY ALL
