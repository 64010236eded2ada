WITH t0 AS (SELECT narration_raw, true_category, lower(narration_raw) AS x FROM transaction_ledger
            WHERE narration_raw IS NOT NULL AND true_category IS NOT NULL),
p AS (SELECT true_category AS t, coalesce(
  CASE WHEN regexp_matches(x, '(^|[^\p{L}\p{Nd}_])sal([^\p{L}\p{Nd}_]|$)') OR contains(x, 'salary') OR contains(x, 'sal/') THEN 'salary'
       WHEN regexp_matches(x, '(^|[^\p{L}\p{Nd}_])emi([^\p{L}\p{Nd}_]|$)') OR regexp_matches(x, 'loan[0-9]') OR contains(x, 'ecs-emi') THEN 'emi'
       WHEN contains(x, 'rent') OR contains(x, 'landlord') THEN 'rent'
       WHEN contains(x, 'insufficient') OR contains(x, 'return') OR contains(x, 'bounce') THEN 'bounce'
       WHEN contains(x, 'business') OR contains(x, 'receipt') OR contains(x, 'gst') THEN 'business_income'
       WHEN contains(x, 'transfer-in') OR contains(x, 'window') OR regexp_matches(x, 'round.?trip') THEN 'suspicious'
       WHEN contains(x, 'swiggy') OR contains(x, 'zomato') OR contains(x, 'bigbasket') OR contains(x, 'amazon')
            OR contains(x, 'flipkart') OR contains(x, 'payment') THEN 'discretionary' END, 'unmatched') AS p FROM t0),
labels AS (SELECT t AS label FROM p UNION SELECT p FROM p),
c AS (SELECT label,
        (SELECT count(*) FROM p WHERE t = label AND p = label) AS tp,
        (SELECT count(*) FROM p WHERE p = label AND t <> label) AS fp,
        (SELECT count(*) FROM p WHERE t = label AND p <> label) AS fn FROM labels)
SELECT label, tp, fp, fn, tp + fn AS support,
  CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall,
  CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END AS f1
FROM c
