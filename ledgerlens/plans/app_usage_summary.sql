WITH top AS (SELECT customer_id, arg_min(product_viewed, struct_pack(k := -n, p := product_viewed)) AS p
             FROM (SELECT customer_id, product_viewed, count(*) AS n FROM behavioral_log
                   WHERE product_viewed IS NOT NULL AND product_viewed <> 'none' GROUP BY 1, 2) c GROUP BY 1)
SELECT b.customer_id,
  count(*) FILTER (WHERE event_type = 'app_login') AS evt_app_login,
  count(*) FILTER (WHERE event_type = 'product_page_view') AS evt_product_page_view,
  count(*) FILTER (WHERE event_type = 'loan_calculator_used') AS evt_loan_calculator_used,
  count(*) FILTER (WHERE event_type = 'customer_care_chat') AS evt_customer_care_chat,
  count(*) FILTER (WHERE event_type = 'sms_click') AS evt_sms_click,
  avg(session_duration_seconds) AS avg_session_seconds, count(session_duration_seconds) AS total_sessions,
  coalesce(any_value(top.p), 'none') AS most_viewed_product,
  count(*) FILTER (WHERE event_type = 'loan_calculator_used' AND product_viewed = 'personal') AS calc_used_personal,
  count(*) FILTER (WHERE event_type = 'loan_calculator_used' AND product_viewed = 'home') AS calc_used_home,
  count(*) FILTER (WHERE event_type = 'loan_calculator_used' AND product_viewed = 'auto') AS calc_used_auto,
  count(*) FILTER (WHERE event_type = 'loan_calculator_used' AND product_viewed = 'mortgage') AS calc_used_mortgage
FROM behavioral_log b LEFT JOIN top USING (customer_id) GROUP BY b.customer_id
