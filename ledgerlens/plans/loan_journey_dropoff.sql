WITH events AS (
  SELECT customer_id, product_viewed AS product, event_type, timestamp FROM behavioral_log
  WHERE timestamp IS NOT NULL AND product_viewed IN ('personal', 'home', 'auto', 'mortgage')
),
viewers AS (SELECT customer_id, product, min(timestamp) AS first_view FROM events WHERE event_type = 'product_page_view' GROUP BY ALL),
steps AS (
  SELECT v.customer_id, product, c.city_tier,
    EXISTS (FROM events e WHERE e.customer_id = v.customer_id AND e.product = v.product AND e.event_type = 'loan_calculator_used' AND e.timestamp >= first_view) AS calculated,
    EXISTS (FROM loan_labels l WHERE l.customer_id = v.customer_id AND lower(trim(l.loan_type)) = v.product AND applied_flag = 1) AS applied,
    EXISTS (FROM loan_labels l WHERE l.customer_id = v.customer_id AND lower(trim(l.loan_type)) = v.product AND applied_flag = 1 AND converted_flag = 1) AS converted
  FROM viewers v JOIN (SELECT DISTINCT customer_id, city_tier FROM customer_master) c USING (customer_id)
),
counts AS (
  SELECT product, city_tier, count(*) AS viewed, count(*) FILTER (WHERE calculated) AS calculated,
    count(*) FILTER (WHERE calculated AND applied) AS applied, count(*) FILTER (WHERE calculated AND converted) AS converted
  FROM steps GROUP BY ALL
)
SELECT *, calculated / nullif(viewed, 0) AS calculated_rate, applied / nullif(calculated, 0) AS applied_rate, converted / nullif(applied, 0) AS converted_rate FROM counts
