SELECT customer_id, declared_annual_income,
  CASE WHEN abs(declared_annual_income) >= 10000000 THEN 'Rs ' || printf('%.2f', declared_annual_income / 10000000) || ' Cr'
       WHEN abs(declared_annual_income) >= 100000 THEN 'Rs ' || printf('%.2f', declared_annual_income / 100000) || ' L'
       ELSE 'Rs ' || format('{:,}', CAST(round(declared_annual_income) AS BIGINT)) END AS income_text
FROM (SELECT DISTINCT * FROM customer_master) c WHERE declared_annual_income IS NOT NULL
