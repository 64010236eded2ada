SELECT applied_flag, loan_type, count(*) AS n FROM loan_labels
WHERE applied_flag IS NOT NULL AND loan_type IS NOT NULL
GROUP BY CUBE (applied_flag, loan_type)
