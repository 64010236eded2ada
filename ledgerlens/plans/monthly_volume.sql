WITH {typed_ledger}
SELECT month, count(*) AS rows, count(DISTINCT customer_id) AS customers,
  CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS DECIMAL(18,2)) AS credit_sum,
  CAST(coalesce(sum(-amount) FILTER (WHERE amount < 0), 0) AS DECIMAL(18,2)) AS debit_sum
FROM typed_ledger WHERE date IS NOT NULL GROUP BY month
