WITH {typed_ledger},
{applied},
pm AS (SELECT customer_id, month,
         CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS DOUBLE) AS credit,
         CAST(coalesce(sum(-amount) FILTER (WHERE amount < 0), 0) AS DOUBLE) AS debit, count(*) AS txns
       FROM typed_ledger WHERE date IS NOT NULL GROUP BY 1, 2),
j AS (SELECT pm.*, a.applied AS f FROM pm JOIN applied a USING (customer_id) WHERE a.applied IS NOT NULL),
g AS (SELECT month,
        avg(credit) FILTER (WHERE f = 0) AS avg_credit_0, avg(credit) FILTER (WHERE f = 1) AS avg_credit_1,
        avg(debit) FILTER (WHERE f = 0) AS avg_debit_0, avg(debit) FILTER (WHERE f = 1) AS avg_debit_1,
        avg(txns) FILTER (WHERE f = 0) AS avg_txn_0, avg(txns) FILTER (WHERE f = 1) AS avg_txn_1
      FROM j GROUP BY month)
SELECT month, avg_credit_0, avg_credit_1,
  round((avg_credit_1 - avg_credit_0) / greatest(abs(avg_credit_0), 1) * 100, 2) AS credit_gap_pct,
  avg_debit_0, avg_debit_1,
  round((avg_debit_1 - avg_debit_0) / greatest(abs(avg_debit_0), 1) * 100, 2) AS debit_gap_pct,
  avg_txn_0, avg_txn_1
FROM g
