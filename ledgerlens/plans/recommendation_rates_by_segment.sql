WITH {typed_ledger},
{monthly},
{profile},
{stress_signals},
{stress},
{behavior},
j AS (SELECT p.*, coalesce(s.is_stressed, 0) AS st, coalesce(i.interest_home, 0) AS ih, coalesce(i.interest_auto, 0) AS ia,
        coalesce(i.interest_personal, 0) AS ip, coalesce(i.interest_mortgage, 0) AS im,
        coalesce(p.age, 35) AS a, coalesce(p.existing_loan_count, 0) AS l
      FROM profile p LEFT JOIN stress s USING (customer_id) LEFT JOIN interest i USING (customer_id)),
rec AS (SELECT customer_id,
  CASE WHEN st = 1 THEN 'none'
       WHEN greatest(ih, ia, ip, im) > 0 THEN CASE WHEN ih = greatest(ih, ia, ip, im) THEN 'home' WHEN ia = greatest(ih, ia, ip, im) THEN 'auto'
                                                  WHEN ip = greatest(ih, ia, ip, im) THEN 'personal' ELSE 'mortgage' END
       WHEN a <= 30 AND residence_owned = 0 AND l = 0 THEN 'personal'
       WHEN a > 30 AND a <= 45 AND l = 0 AND has_home_loan = 0 THEN 'home'
       WHEN has_mortgage_loan = 1 THEN 'mortgage' WHEN l >= 1 THEN 'personal' ELSE 'personal' END AS product,
  CASE WHEN st = 1 THEN 'stressed' WHEN greatest(ih, ia, ip, im) > 0 THEN 'interest'
       WHEN a <= 30 AND residence_owned = 0 AND l = 0 THEN 'young_renter'
       WHEN a > 30 AND a <= 45 AND l = 0 AND has_home_loan = 0 THEN 'family_age'
       WHEN has_mortgage_loan = 1 THEN 'mortgage_holder' WHEN l >= 1 THEN 'existing_borrower' ELSE 'default' END AS reason
FROM j),
c AS (SELECT m.city_tier, m.occupation_type, m.age, rec.product, rec.reason
      FROM (SELECT DISTINCT * FROM customer_master) m JOIN rec USING (customer_id)),
l AS (SELECT 'all' AS dimension, 'all' AS segment, product, reason FROM c
      UNION ALL SELECT 'city_tier', city_tier, product, reason FROM c
      UNION ALL SELECT 'occupation_type', occupation_type, product, reason FROM c
      UNION ALL SELECT 'age_band', CASE WHEN age IS NULL THEN 'unknown' WHEN age <= 30 THEN '21_30' WHEN age <= 40 THEN '31_40'
                                        WHEN age <= 50 THEN '41_50' ELSE '51_60' END, product, reason FROM c)
SELECT dimension, segment, count(*) AS customers, avg(CAST(product <> 'none' AS DOUBLE)) AS offer_rate,
  avg(CAST(reason = 'stressed' AS DOUBLE)) AS withheld_rate
FROM l GROUP BY dimension, segment
