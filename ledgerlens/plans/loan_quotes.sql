WITH bp AS (SELECT DISTINCT trim(customer_id) AS customer_id, coalesce(bureau_score_proxy, 650) >= 600 AS eligible FROM customer_master),
a AS (SELECT DISTINCT * FROM loan_labels WHERE applied_flag = 1 AND application_amount > 0),
q AS (SELECT a.customer_id, a.loan_type, a.application_amount, y AS years,
        CASE lower(trim(a.loan_type)) WHEN 'home' THEN 8.50 WHEN 'auto' THEN 8.90 ELSE 10.25 END AS rate, bp.eligible
      FROM a JOIN bp USING (customer_id), (SELECT unnest([1, 3, 5, 10, 20]) AS y) t),
m AS (SELECT *, CAST(greatest(1, round(12 * years)) AS INTEGER) AS months, rate / 1200 AS r FROM q)
SELECT customer_id, loan_type, application_amount, CAST(years AS INTEGER) AS years, CAST(rate AS DOUBLE) AS rate,
  application_amount * rate * years / 100 AS simple_interest,
  application_amount + application_amount * rate * years / 100 AS total, months,
  application_amount * r * pow(1 + r, months) / (pow(1 + r, months) - 1) AS emi,
  application_amount * r * pow(1 + r, months) / (pow(1 + r, months) - 1) * months AS emi_total,
  application_amount AS approved_amount, eligible
FROM m
