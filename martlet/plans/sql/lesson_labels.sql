SELECT lesson_id, string_split_regex(trim(title), '\s+')[1] AS icon,
       CASE WHEN len(string_split_regex(trim(title), '\s+')) >= 2 THEN string_split_regex(trim(title), '\s+')[2] END AS short_label,
       CASE WHEN position(' ' IN title) > 0 THEN substr(title, position(' ' IN title) + 1) ELSE title END AS name
FROM lessons
