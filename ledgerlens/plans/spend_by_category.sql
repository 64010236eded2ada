WITH {typed_ledger},
{monthly},
g AS (SELECT customer_id, avg(emi_sum) AS a1, avg(rent_sum) AS a2, avg(discretionary_sum) AS a3,
        avg(business_income_sum) AS a4, greatest(0, avg(net_flow)) AS a5 FROM monthly GROUP BY customer_id)
SELECT customer_id, 'EMI' AS category, a1 AS average FROM g
UNION ALL SELECT customer_id, 'Rent', a2 FROM g
UNION ALL SELECT customer_id, 'Everyday spending', a3 FROM g
UNION ALL SELECT customer_id, 'Business expenses', a4 FROM g
UNION ALL SELECT customer_id, 'Savings', a5 FROM g
