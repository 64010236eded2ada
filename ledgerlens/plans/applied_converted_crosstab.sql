SELECT applied_flag,
  count(*) FILTER (WHERE converted_flag = 0) AS converted_0,
  count(*) FILTER (WHERE converted_flag = 1) AS converted_1,
  count(*) FILTER (WHERE converted_flag IS NULL) AS converted_null,
  count(*) FILTER (WHERE converted_flag NOT IN (0, 1)) AS converted_other
FROM loan_labels GROUP BY applied_flag
