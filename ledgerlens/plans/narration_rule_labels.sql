WITH t AS (SELECT transaction_id, narration_raw, true_category, lower(narration_raw) AS x FROM transaction_ledger)
SELECT transaction_id, narration_raw, true_category,
  CASE WHEN regexp_matches(x, '(^|[^\p{L}\p{Nd}_])sal([^\p{L}\p{Nd}_]|$)') OR contains(x, 'salary') OR contains(x, 'sal/') THEN 'salary'
       WHEN regexp_matches(x, '(^|[^\p{L}\p{Nd}_])emi([^\p{L}\p{Nd}_]|$)') OR regexp_matches(x, 'loan[0-9]') OR contains(x, 'ecs-emi') THEN 'emi'
       WHEN contains(x, 'rent') OR contains(x, 'landlord') THEN 'rent'
       WHEN contains(x, 'insufficient') OR contains(x, 'return') OR contains(x, 'bounce') THEN 'bounce'
       WHEN contains(x, 'business') OR contains(x, 'receipt') OR contains(x, 'gst') THEN 'business_income'
       WHEN contains(x, 'transfer-in') OR contains(x, 'window') OR regexp_matches(x, 'round.?trip') THEN 'suspicious'
       WHEN contains(x, 'swiggy') OR contains(x, 'zomato') OR contains(x, 'bigbasket') OR contains(x, 'amazon')
            OR contains(x, 'flipkart') OR contains(x, 'payment') THEN 'discretionary' END AS rule_label
FROM t
