WITH m AS (SELECT DISTINCT customer_id FROM customer_master),
ids AS (
  SELECT DISTINCT 'loan_labels' AS table_name, customer_id FROM loan_labels WHERE customer_id IS NOT NULL
  UNION SELECT DISTINCT 'transaction_ledger', customer_id FROM transaction_ledger WHERE customer_id IS NOT NULL
  UNION SELECT DISTINCT 'behavioral_log', customer_id FROM behavioral_log WHERE customer_id IS NOT NULL
  UNION SELECT DISTINCT 'chat_turns', customer_id FROM chat_turns WHERE customer_id IS NOT NULL),
t AS (SELECT ids.table_name, ids.customer_id, m.customer_id IS NULL AS orphan FROM ids LEFT JOIN m USING (customer_id)),
names AS (SELECT * FROM (VALUES ('loan_labels'), ('transaction_ledger'), ('behavioral_log'), ('chat_turns')) v(table_name))
SELECT n.table_name,
  CAST(coalesce((SELECT count(*) FROM t WHERE t.table_name = n.table_name), 0) AS BIGINT) AS distinct_ids,
  CAST(coalesce((SELECT count(*) FROM t WHERE t.table_name = n.table_name AND orphan), 0) AS BIGINT) AS orphan_ids,
  100.0 * (SELECT count(*) FROM t WHERE t.table_name = n.table_name AND NOT orphan) / (SELECT count(*) FROM m) AS covered_pct,
  coalesce((SELECT list(customer_id ORDER BY customer_id) FROM (SELECT customer_id FROM t WHERE t.table_name = n.table_name AND orphan ORDER BY customer_id LIMIT 5)), []) AS orphan_sample
FROM names n
