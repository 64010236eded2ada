WITH {typed_ledger},
d AS (SELECT DISTINCT * FROM typed_ledger WHERE date IS NOT NULL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY date DESC, transaction_id DESC, ingested_at DESC) AS INTEGER) AS rank FROM d)
SELECT customer_id, rank, date, transaction_id, true_category,
  CASE WHEN direction = 'credit' THEN 'in' ELSE 'out' END AS flow, abs(amount) AS amount_abs
FROM r WHERE rank <= 10
