WITH {typed_ledger},
v AS (
  SELECT 'customer_master' AS table_name, 'age' AS column_name, CAST(age AS DOUBLE) AS x FROM customer_master
  UNION ALL SELECT 'customer_master', 'employment_tenure_months', employment_tenure_months FROM customer_master
  UNION ALL SELECT 'customer_master', 'declared_annual_income', declared_annual_income FROM customer_master
  UNION ALL SELECT 'customer_master', 'existing_loan_count', existing_loan_count FROM customer_master
  UNION ALL SELECT 'customer_master', 'relationship_tenure_years', relationship_tenure_years FROM customer_master
  UNION ALL SELECT 'customer_master', 'bureau_score_proxy', bureau_score_proxy FROM customer_master
  UNION ALL SELECT 'loan_labels', 'applied_flag', applied_flag FROM loan_labels
  UNION ALL SELECT 'loan_labels', 'converted_flag', converted_flag FROM loan_labels
  UNION ALL SELECT 'loan_labels', 'application_amount', application_amount FROM loan_labels
  UNION ALL SELECT 'transaction_ledger', 'amount', CAST(amount AS DOUBLE) FROM typed_ledger
  UNION ALL SELECT 'behavioral_log', 'session_duration_seconds', session_duration_seconds FROM behavioral_log)
SELECT table_name, column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
  quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM v GROUP BY table_name, column_name
