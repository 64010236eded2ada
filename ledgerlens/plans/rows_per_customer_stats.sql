WITH c AS (SELECT 'transaction_ledger' AS table_name, customer_id, count(*) AS n FROM transaction_ledger GROUP BY customer_id
           UNION ALL SELECT 'behavioral_log', customer_id, count(*) FROM behavioral_log GROUP BY customer_id)
SELECT table_name, count(*) AS customers, avg(n) AS mean_rows, stddev_samp(n) AS std_rows, min(n) AS min_rows,
  quantile_cont(n, 0.25) AS p25, quantile_cont(n, 0.5) AS p50, quantile_cont(n, 0.75) AS p75, max(n) AS max_rows
FROM c GROUP BY table_name
