WITH {typed_ledger},
versions AS (
  SELECT DISTINCT * EXCLUDE (month) FROM typed_ledger WHERE date IS NOT NULL AND amount IS NOT NULL
),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS age,
    count(*) OVER (PARTITION BY transaction_id) AS versions,
    first_value(amount) OVER (PARTITION BY transaction_id ORDER BY ingested_at) AS original_amount
  FROM versions
)
SELECT transaction_id, customer_id, date, amount, direction, channel, narration_raw, true_category, ingested_at, versions, original_amount
FROM placed WHERE age = 1
