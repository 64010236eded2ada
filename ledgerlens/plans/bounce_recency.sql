WITH {typed_ledger},
e AS (SELECT max(date) AS d FROM typed_ledger)
SELECT customer_id, count(*) FILTER (WHERE true_category = 'bounce' AND amount IS NOT NULL) AS bounce_count,
  coalesce(CAST(floor((epoch((SELECT d FROM e)) - epoch(max(date) FILTER (WHERE true_category = 'bounce'))) / 86400) AS BIGINT), 9999) AS days_since_last_bounce,
  count(*) FILTER (WHERE true_category = 'window_dressing') AS window_dressing_count,
  CAST(count(*) FILTER (WHERE true_category = 'window_dressing') > 0 AS INTEGER) AS is_window_dressing
FROM typed_ledger GROUP BY customer_id
