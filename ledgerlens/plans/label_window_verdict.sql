WITH {typed_ledger},
{applied},
pm AS (SELECT customer_id, month, count(*) AS emi_count FROM typed_ledger
       WHERE true_category = 'emi' AND date IS NOT NULL GROUP BY 1, 2),
e AS (SELECT month, a.converted AS f, avg(emi_count) AS v
      FROM pm JOIN applied a USING (customer_id) WHERE a.converted IS NOT NULL GROUP BY 1, 2),
r AS (SELECT f, v, row_number() OVER (PARTITION BY f ORDER BY month) AS ra,
             row_number() OVER (PARTITION BY f ORDER BY month DESC) AS rd FROM e),
s AS (SELECT avg(v) FILTER (WHERE f = 0 AND ra <= 6) AS first_0, avg(v) FILTER (WHERE f = 0 AND rd <= 6) AS second_0,
             avg(v) FILTER (WHERE f = 1 AND ra <= 6) AS first_1, avg(v) FILTER (WHERE f = 1 AND rd <= 6) AS second_1 FROM r)
SELECT first_0, second_0, first_1, second_1,
  CASE WHEN first_0 <> 0 THEN second_0 / first_0 END AS growth_0,
  CASE WHEN first_1 <> 0 THEN second_1 / first_1 END AS growth_1,
  coalesce(second_1 > 1.15 * first_1 AND second_1 > 1.15 * second_0, false) AS leak_suspected
FROM s
