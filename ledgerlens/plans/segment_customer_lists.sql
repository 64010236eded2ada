WITH {typed_ledger},
{monthly},
{profile},
{snapshot},
{regularity},
{life_stage}
SELECT life_stage, position, customer_id FROM (
  SELECT life_stage, CAST(row_number() OVER (PARTITION BY life_stage ORDER BY customer_id) AS INTEGER) AS position, customer_id
  FROM life_stage WHERE life_stage IN ('debt_stressed', 'young_family', 'mortgage_holder', 'young_renter',
                                       'established_borrower', 'established_saver')) r
WHERE position <= 30
