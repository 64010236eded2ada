WITH {typed_ledger},
cm AS (SELECT count(*) AS n, count(DISTINCT customer_id) AS k,
         count(*) FILTER (WHERE age IS NOT NULL AND (age < 21 OR age > 60)) AS oor FROM customer_master),
ll AS (SELECT count(*) AS n, count(DISTINCT customer_id) AS k,
         count(*) FILTER (WHERE converted_flag = 1 AND applied_flag = 0) AS cna FROM loan_labels),
tl AS (SELECT count(*) AS n, count(DISTINCT transaction_id) AS k,
         count(*) FILTER (WHERE direction = 'credit' AND amount < 0) AS cn,
         count(*) FILTER (WHERE direction = 'debit' AND amount > 0) AS dp FROM typed_ledger),
tu AS (SELECT count(*) FILTER (WHERE date IS NOT NULL AND NOT coalesce(
                 regexp_full_match(trim(date), '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?')
                 AND (try_strptime(trim(date), '%Y-%m-%d %H:%M:%S') IS NOT NULL
                      OR try_strptime(trim(date), '%Y-%m-%d') IS NOT NULL), false)) AS ud,
              count(*) FILTER (WHERE amount IS NOT NULL AND NOT coalesce(
                 regexp_full_match(trim(amount), '-?\d+(\.\d{1,2})?')
                 AND TRY_CAST(trim(amount) AS DECIMAL(18,2)) IS NOT NULL, false)) AS ua
       FROM transaction_ledger),
bl AS (SELECT count(*) AS n, count(DISTINCT event_id) AS k FROM behavioral_log),
fixed AS (
  SELECT 'customer_master' AS table_name, 'rows' AS "check", NULL AS column_name, n AS value FROM cm
  UNION ALL SELECT 'customer_master', 'duplicate_key', 'customer_id', n - k FROM cm
  UNION ALL SELECT 'customer_master', 'out_of_range', 'age', oor FROM cm
  UNION ALL SELECT 'loan_labels', 'rows', NULL, n FROM ll
  UNION ALL SELECT 'loan_labels', 'duplicate_key', 'customer_id', n - k FROM ll
  UNION ALL SELECT 'loan_labels', 'converted_not_applied', 'converted_flag', cna FROM ll
  UNION ALL SELECT 'transaction_ledger', 'rows', NULL, n FROM tl
  UNION ALL SELECT 'transaction_ledger', 'duplicate_key', 'transaction_id', n - k FROM tl
  UNION ALL SELECT 'transaction_ledger', 'credit_negative', 'amount', cn FROM tl
  UNION ALL SELECT 'transaction_ledger', 'debit_positive', 'amount', dp FROM tl
  UNION ALL SELECT 'transaction_ledger', 'unparsed', 'date', ud FROM tu
  UNION ALL SELECT 'transaction_ledger', 'unparsed', 'amount', ua FROM tu
  UNION ALL SELECT 'behavioral_log', 'rows', NULL, n FROM bl
  UNION ALL SELECT 'behavioral_log', 'duplicate_key', 'event_id', n - k FROM bl),
nulls AS (
  SELECT 'customer_master' AS table_name, 'nulls' AS "check", column_name, value FROM (
    UNPIVOT (SELECT count(*) - count(customer_id) AS customer_id, count(*) - count(age) AS age,
       count(*) - count(employment_tenure_months) AS employment_tenure_months,
       count(*) - count(declared_annual_income) AS declared_annual_income,
       count(*) - count(existing_loan_count) AS existing_loan_count,
       count(*) - count(existing_loan_types) AS existing_loan_types,
       count(*) - count(relationship_tenure_years) AS relationship_tenure_years,
       count(*) - count(bureau_score_proxy) AS bureau_score_proxy,
       count(*) - count(occupation_type) AS occupation_type, count(*) - count(city_tier) AS city_tier,
       count(*) - count(residence_type) AS residence_type FROM customer_master)
    ON COLUMNS(*) INTO NAME column_name VALUE value)
  UNION ALL
  SELECT 'loan_labels', 'nulls', column_name, value FROM (
    UNPIVOT (SELECT count(*) - count(customer_id) AS customer_id, count(*) - count(applied_flag) AS applied_flag,
       count(*) - count(converted_flag) AS converted_flag, count(*) - count(loan_type) AS loan_type,
       count(*) - count(application_amount) AS application_amount FROM loan_labels)
    ON COLUMNS(*) INTO NAME column_name VALUE value)
  UNION ALL
  SELECT 'transaction_ledger', 'nulls', column_name, value FROM (
    UNPIVOT (SELECT count(*) - count(customer_id) AS customer_id, count(*) - count(transaction_id) AS transaction_id,
       count(*) - count(date) AS date, count(*) - count(amount) AS amount, count(*) - count(direction) AS direction,
       count(*) - count(channel) AS channel, count(*) - count(narration_raw) AS narration_raw,
       count(*) - count(true_category) AS true_category, count(*) - count(ingested_at) AS ingested_at FROM typed_ledger)
    ON COLUMNS(*) INTO NAME column_name VALUE value)
  UNION ALL
  SELECT 'behavioral_log', 'nulls', column_name, value FROM (
    UNPIVOT (SELECT count(*) - count(customer_id) AS customer_id, count(*) - count(event_id) AS event_id,
       count(*) - count("timestamp") AS "timestamp", count(*) - count(event_type) AS event_type,
       count(*) - count(product_viewed) AS product_viewed,
       count(*) - count(session_duration_seconds) AS session_duration_seconds,
       count(*) - count(received_at) AS received_at FROM behavioral_log)
    ON COLUMNS(*) INTO NAME column_name VALUE value))
SELECT table_name, "check", CAST(column_name AS VARCHAR) AS column_name, CAST(value AS BIGINT) AS value FROM fixed
UNION ALL
SELECT table_name, "check", column_name, CAST(value AS BIGINT) FROM nulls WHERE value > 0
