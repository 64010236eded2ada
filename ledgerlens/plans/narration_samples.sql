WITH {typed_ledger}
SELECT true_category, rank, transaction_id, narration_raw FROM (
  SELECT true_category, CAST(row_number() OVER (PARTITION BY true_category ORDER BY date ASC NULLS LAST,
      transaction_id ASC NULLS LAST, narration_raw ASC NULLS LAST) AS INTEGER) AS rank, transaction_id, narration_raw
  FROM typed_ledger WHERE true_category IS NOT NULL) r
WHERE rank <= 4
