WITH {typed_ledger},
c AS (SELECT customer_id, month, count(*) AS c FROM typed_ledger WHERE date IS NOT NULL GROUP BY 1, 2)
SELECT count(DISTINCT month) AS months, count(*) AS pairs, avg(c) AS mean_count, min(c) AS min_count, max(c) AS max_count FROM c
