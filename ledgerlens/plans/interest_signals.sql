WITH {behavior},
l AS (SELECT customer_id, 'home' AS product, interest_home AS interest FROM interest
      UNION ALL SELECT customer_id, 'auto', interest_auto FROM interest
      UNION ALL SELECT customer_id, 'personal', interest_personal FROM interest
      UNION ALL SELECT customer_id, 'mortgage', interest_mortgage FROM interest)
SELECT l.customer_id, l.product, l.interest, b.since_last_raw AS days_since_last_login,
  CASE f.funnel_stage WHEN 'application_intent' THEN 'call' WHEN 'browsing' THEN 'in_app_message'
                      WHEN 'logged_in' THEN 'sms' ELSE 'branch_or_phone' END AS contact
FROM l JOIN beh_base b USING (customer_id) JOIN funnel f USING (customer_id) WHERE l.interest > 0
