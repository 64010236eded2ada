WITH {typed_ledger},
{applied},
pm AS (SELECT customer_id, month, CAST(coalesce(sum(amount), 0) AS DOUBLE) AS credit
       FROM typed_ledger WHERE direction = 'credit' AND date IS NOT NULL GROUP BY 1, 2),
j AS (SELECT pm.*, a.applied AS applied_flag FROM pm JOIN applied a USING (customer_id) WHERE a.applied IS NOT NULL),
mo AS (SELECT applied_flag, month, dense_rank() OVER (PARTITION BY applied_flag ORDER BY month) AS ra,
              dense_rank() OVER (PARTITION BY applied_flag ORDER BY month DESC) AS rd
       FROM (SELECT DISTINCT applied_flag, month FROM j) d),
g AS (SELECT j.applied_flag, avg(credit) FILTER (WHERE ra <= 3) AS first3_avg, avg(credit) FILTER (WHERE rd <= 3) AS last3_avg
      FROM j JOIN mo USING (applied_flag, month) GROUP BY 1)
SELECT applied_flag, first3_avg, last3_avg, CASE WHEN first3_avg <> 0 THEN last3_avg / first3_avg END AS ratio FROM g
