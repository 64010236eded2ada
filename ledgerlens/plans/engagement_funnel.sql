WITH {behavior}
SELECT * FROM funnel
