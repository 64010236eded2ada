WITH {typed_ledger},
versions AS (
  SELECT DISTINCT * EXCLUDE (month) FROM typed_ledger WHERE date IS NOT NULL AND amount IS NOT NULL
),
lines AS (
  SELECT * FROM versions
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1
)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY date DESC, transaction_id DESC) AS position,
  transaction_id, date, amount, direction, channel, narration_raw, true_category,
  sum(amount) OVER (PARTITION BY customer_id ORDER BY date, transaction_id ROWS UNBOUNDED PRECEDING) AS running_total
FROM lines
