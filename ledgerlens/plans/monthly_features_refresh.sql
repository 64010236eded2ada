WITH {typed_ledger},
{monthly},
arrived AS (
  SELECT customer_id, month, count(*) FILTER (WHERE ingested_at >= TIMESTAMP '2025-05-01') AS new_rows,
    count(*) FILTER (WHERE ingested_at < TIMESTAMP '2025-05-01') AS txn_count_before
  FROM typed_ledger
  WHERE date BETWEEN TIMESTAMP '2024-01-01' AND TIMESTAMP '2025-05-31'
  GROUP BY customer_id, month
)
SELECT customer_id, month, new_rows, txn_count_before, txn_count, credit_sum, debit_sum, net_flow, savings_rate
FROM arrived JOIN monthly USING (customer_id, month) WHERE new_rows > 0
