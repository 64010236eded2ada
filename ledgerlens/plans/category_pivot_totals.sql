WITH {typed_ledger}
SELECT customer_id,
  CAST(coalesce(sum(amount) FILTER (WHERE true_category = 'salary'), 0) AS DECIMAL(18,2)) AS sum_salary,
  CAST(coalesce(sum(amount) FILTER (WHERE true_category = 'business_income'), 0) AS DECIMAL(18,2)) AS sum_business_income,
  CAST(coalesce(sum(amount) FILTER (WHERE true_category = 'emi'), 0) AS DECIMAL(18,2)) AS sum_emi,
  CAST(coalesce(sum(amount) FILTER (WHERE true_category = 'rent'), 0) AS DECIMAL(18,2)) AS sum_rent,
  CAST(coalesce(sum(amount) FILTER (WHERE true_category = 'discretionary'), 0) AS DECIMAL(18,2)) AS sum_discretionary,
  CAST(coalesce(sum(amount) FILTER (WHERE true_category = 'bounce'), 0) AS DECIMAL(18,2)) AS sum_bounce,
  CAST(coalesce(sum(amount) FILTER (WHERE true_category = 'suspicious'), 0) AS DECIMAL(18,2)) AS sum_suspicious,
  CAST(coalesce(sum(amount) FILTER (WHERE true_category = 'window_dressing'), 0) AS DECIMAL(18,2)) AS sum_window_dressing,
  count(amount) FILTER (WHERE true_category = 'salary') AS count_salary,
  count(amount) FILTER (WHERE true_category = 'business_income') AS count_business_income,
  count(amount) FILTER (WHERE true_category = 'emi') AS count_emi,
  count(amount) FILTER (WHERE true_category = 'rent') AS count_rent,
  count(amount) FILTER (WHERE true_category = 'discretionary') AS count_discretionary,
  count(amount) FILTER (WHERE true_category = 'bounce') AS count_bounce,
  count(amount) FILTER (WHERE true_category = 'suspicious') AS count_suspicious,
  count(amount) FILTER (WHERE true_category = 'window_dressing') AS count_window_dressing
FROM typed_ledger WHERE true_category IS NOT NULL GROUP BY customer_id
