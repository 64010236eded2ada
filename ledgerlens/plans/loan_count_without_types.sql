SELECT existing_loan_count, count(*) AS n FROM (SELECT DISTINCT * FROM customer_master)
WHERE existing_loan_types IS NULL OR trim(existing_loan_types) = '' GROUP BY existing_loan_count
