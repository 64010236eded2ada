WITH {applied},
c AS (SELECT m.bureau_score_proxy AS x, a.applied AS y FROM (SELECT DISTINCT * FROM customer_master) m JOIN applied a USING (customer_id)
      WHERE a.applied IS NOT NULL AND m.bureau_score_proxy IS NOT NULL)
SELECT count(*) AS n_pairs,
  CASE WHEN count(*) >= 2 AND var_samp(x) > 0 AND var_samp(y) > 0 THEN corr(x, y) END AS correlation
FROM c
