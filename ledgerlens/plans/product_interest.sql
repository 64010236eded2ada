WITH {behavior}
SELECT * FROM interest
