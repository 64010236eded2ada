SELECT 'customer_master' AS table_name, 'occupation_type' AS column_name, occupation_type AS value, count(*) AS n FROM customer_master GROUP BY 3
UNION ALL SELECT 'customer_master', 'city_tier', city_tier, count(*) FROM customer_master GROUP BY 3
UNION ALL SELECT 'customer_master', 'residence_type', residence_type, count(*) FROM customer_master GROUP BY 3
UNION ALL SELECT 'loan_labels', 'applied_flag', CAST(applied_flag AS VARCHAR), count(*) FROM loan_labels GROUP BY 3
UNION ALL SELECT 'loan_labels', 'converted_flag', CAST(converted_flag AS VARCHAR), count(*) FROM loan_labels GROUP BY 3
UNION ALL SELECT 'loan_labels', 'loan_type', loan_type, count(*) FROM loan_labels GROUP BY 3
UNION ALL SELECT 'transaction_ledger', 'direction', direction, count(*) FROM transaction_ledger GROUP BY 3
UNION ALL SELECT 'transaction_ledger', 'channel', channel, count(*) FROM transaction_ledger GROUP BY 3
UNION ALL SELECT 'transaction_ledger', 'true_category', true_category, count(*) FROM transaction_ledger GROUP BY 3
UNION ALL SELECT 'behavioral_log', 'event_type', event_type, count(*) FROM behavioral_log GROUP BY 3
UNION ALL SELECT 'behavioral_log', 'product_viewed', product_viewed, count(*) FROM behavioral_log GROUP BY 3
