WITH {typed_ledger},
{monthly},
g AS (SELECT customer_id, avg(emi_sum) AS e FROM monthly WHERE month BETWEEN DATE '2024-07-01' AND DATE '2025-01-01'
      GROUP BY customer_id HAVING avg(emi_sum) > 0)
SELECT customer_id, CAST(k AS INTEGER) AS month_ahead, e AS expected_emi FROM g, (SELECT unnest([1, 2, 3]) AS k) t
