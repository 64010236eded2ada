SELECT i.customer_id, l.applied_flag, l.converted_flag, l.loan_type, l.application_amount,
  CASE WHEN l.customer_id IS NULL THEN 0 ELSE 1 END AS has_application_label
FROM (SELECT DISTINCT customer_id FROM customer_master) i
LEFT JOIN (SELECT DISTINCT * FROM loan_labels) l USING (customer_id)
