WITH {applied},
c AS (SELECT m.*, a.applied, a.converted FROM (SELECT DISTINCT * FROM customer_master) m JOIN applied a USING (customer_id)
      WHERE a.applied IS NOT NULL),
l AS (
  SELECT 'all' AS dimension, 'all' AS segment, applied, converted FROM c
  UNION ALL SELECT 'city_tier', city_tier, applied, converted FROM c
  UNION ALL SELECT 'occupation_type', occupation_type, applied, converted FROM c
  UNION ALL SELECT 'age_band', CASE WHEN age IS NULL THEN 'unknown' WHEN age <= 30 THEN '21_30' WHEN age <= 40 THEN '31_40'
                                    WHEN age <= 50 THEN '41_50' ELSE '51_60' END, applied, converted FROM c)
SELECT dimension, segment, count(*) AS customers, avg(applied) AS applied_rate, avg(converted) AS converted_rate
FROM l GROUP BY dimension, segment
