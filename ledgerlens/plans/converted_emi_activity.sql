WITH {typed_ledger},
{applied},
pm AS (SELECT customer_id, month, count(*) AS emi_count FROM typed_ledger
       WHERE true_category = 'emi' AND date IS NOT NULL GROUP BY 1, 2)
SELECT month, a.converted AS converted_flag, avg(emi_count) AS avg_emi_count, count(*) AS customers
FROM pm JOIN applied a USING (customer_id) WHERE a.converted IS NOT NULL GROUP BY 1, 2
