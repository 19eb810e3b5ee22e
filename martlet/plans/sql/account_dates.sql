SELECT username, coalesce(strftime(created_at, '%Y-%m-%d'), 'N/A') AS member_since FROM learners
