WITH c AS (SELECT trim(customer_id) AS customer_id, arg_min(struct_pack(age, bureau_score_proxy, existing_loan_count, existing_loan_types,
             relationship_tenure_years, declared_annual_income), to_json(struct_pack(*))) AS r
           FROM (SELECT DISTINCT * FROM customer_master) d GROUP BY 1),
v AS (SELECT customer_id, coalesce(r.age, 30) AS age, coalesce(r.bureau_score_proxy, 650) AS b, coalesce(r.existing_loan_count, 0) AS lc,
        r.existing_loan_types AS t, coalesce(r.relationship_tenure_years, 1.0) AS ten, coalesce(r.declared_annual_income, 0) AS inc FROM c)
SELECT customer_id, CAST(age AS INTEGER) AS age, CAST(b AS INTEGER) AS bureau_score,
  CASE WHEN b >= 750 THEN 'excellent' WHEN b >= 700 THEN 'good' WHEN b >= 650 THEN 'fair' ELSE 'needs_improvement' END AS bureau_grade,
  CAST(lc AS INTEGER) AS loan_count,
  list_filter(list_transform(string_split(replace(coalesce(t, ''), '|', ','), ','), lambda x: trim(x)), lambda x: x <> '') AS loan_types,
  ten AS relationship_years, ten > 5 AS rekyc_due,
  CAST(CASE WHEN inc > 0 THEN floor(inc / 12) ELSE 35000 END AS BIGINT) AS monthly_income, b >= 600 AS score_eligible
FROM v
