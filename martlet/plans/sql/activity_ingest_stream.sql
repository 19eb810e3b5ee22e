SELECT DISTINCT * FROM activity
