WITH {typed_ledger}
SELECT customer_id, transaction_id, date, month, amount, direction, channel, narration_raw, true_category, ingested_at
FROM typed_ledger
