WITH {typed_ledger}
SELECT 'customer_master' AS table_name, 'age' AS column_name, CAST(min(age) AS DOUBLE) AS min_value, CAST(max(age) AS DOUBLE) AS max_value, count(*) - count(age) AS null_count FROM customer_master
UNION ALL SELECT 'customer_master', 'employment_tenure_months', min(employment_tenure_months), max(employment_tenure_months), count(*) - count(employment_tenure_months) FROM customer_master
UNION ALL SELECT 'customer_master', 'declared_annual_income', min(declared_annual_income), max(declared_annual_income), count(*) - count(declared_annual_income) FROM customer_master
UNION ALL SELECT 'customer_master', 'existing_loan_count', min(existing_loan_count), max(existing_loan_count), count(*) - count(existing_loan_count) FROM customer_master
UNION ALL SELECT 'customer_master', 'relationship_tenure_years', min(relationship_tenure_years), max(relationship_tenure_years), count(*) - count(relationship_tenure_years) FROM customer_master
UNION ALL SELECT 'customer_master', 'bureau_score_proxy', min(bureau_score_proxy), max(bureau_score_proxy), count(*) - count(bureau_score_proxy) FROM customer_master
UNION ALL SELECT 'loan_labels', 'application_amount', min(application_amount), max(application_amount), count(*) - count(application_amount) FROM loan_labels
UNION ALL SELECT 'transaction_ledger', 'date', min(epoch(date)), max(epoch(date)), count(*) - count(date) FROM typed_ledger
UNION ALL SELECT 'transaction_ledger', 'amount', min(CAST(amount AS DOUBLE)), max(CAST(amount AS DOUBLE)), count(*) - count(amount) FROM typed_ledger
UNION ALL SELECT 'behavioral_log', 'timestamp', min(epoch("timestamp")), max(epoch("timestamp")), count(*) - count("timestamp") FROM behavioral_log
UNION ALL SELECT 'behavioral_log', 'session_duration_seconds', min(session_duration_seconds), max(session_duration_seconds), count(*) - count(session_duration_seconds) FROM behavioral_log
