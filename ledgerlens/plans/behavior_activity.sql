WITH {behavior}
SELECT * FROM activity
