WITH {typed_ledger},
pm AS (SELECT customer_id, month, CAST(coalesce(sum(amount), 0) AS DOUBLE) AS net FROM typed_ledger WHERE date IS NOT NULL GROUP BY 1, 2)
SELECT customer_id, count(*) AS months, avg(net) AS avg_monthly_net, stddev_samp(net) AS net_volatility FROM pm GROUP BY 1
