WITH v AS (
  SELECT 'age' AS attribute, CAST(age AS DOUBLE) AS x FROM (SELECT DISTINCT * FROM customer_master)
  UNION ALL SELECT 'declared_annual_income', declared_annual_income FROM (SELECT DISTINCT * FROM customer_master)
  UNION ALL SELECT 'bureau_score_proxy', bureau_score_proxy FROM (SELECT DISTINCT * FROM customer_master)
  UNION ALL SELECT 'session_duration_seconds', session_duration_seconds FROM behavioral_log),
nb AS (SELECT * FROM (VALUES ('age', 20), ('declared_annual_income', 30), ('bureau_score_proxy', 30),
                             ('session_duration_seconds', 40)) t(attribute, bins)),
b AS (SELECT nb.attribute, nb.bins, lo, hi, (hi - lo) / nb.bins AS w
      FROM nb LEFT JOIN (SELECT attribute, min(x) AS lo, max(x) AS hi FROM v WHERE x IS NOT NULL GROUP BY attribute) m USING (attribute)),
c AS (SELECT v.attribute, CASE WHEN w = 0 THEN 0 ELSE least(bins - 1, CAST(floor((x - lo) / w) AS INTEGER)) END AS bin, count(*) AS n
      FROM v JOIN b USING (attribute) WHERE x IS NOT NULL GROUP BY 1, 2),
g AS (SELECT b.*, CAST(unnest(range(0, bins)) AS INTEGER) AS bin FROM b)
SELECT g.attribute, g.bin, lo + g.bin * w AS lower, lo + (g.bin + 1) * w AS upper, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM g LEFT JOIN c USING (attribute, bin)
