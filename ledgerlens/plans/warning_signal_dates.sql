WITH {typed_ledger}
SELECT true_category AS category, CAST(date AS DATE) AS day, count(*) AS rows, count(DISTINCT customer_id) AS customers
FROM typed_ledger
WHERE true_category IN ('bounce', 'window_dressing', 'suspicious') AND date IS NOT NULL
GROUP BY ALL
