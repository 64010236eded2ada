WITH {typed_ledger},
{monthly_all},
z AS (SELECT * FROM monthly_all),
zz AS (
  SELECT customer_id, month,
    CASE WHEN stddev_samp(txn_count) OVER w IS NULL OR stddev_samp(txn_count) OVER w = 0 THEN 0 ELSE (txn_count - avg(txn_count) OVER w) / stddev_samp(txn_count) OVER w END AS z_txn_count,
    CASE WHEN stddev_samp(credit_sum) OVER w IS NULL OR stddev_samp(credit_sum) OVER w = 0 THEN 0 ELSE (credit_sum - avg(credit_sum) OVER w) / stddev_samp(credit_sum) OVER w END AS z_credit_sum,
    CASE WHEN stddev_samp(debit_sum) OVER w IS NULL OR stddev_samp(debit_sum) OVER w = 0 THEN 0 ELSE (debit_sum - avg(debit_sum) OVER w) / stddev_samp(debit_sum) OVER w END AS z_debit_sum,
    CASE WHEN stddev_samp(net_flow) OVER w IS NULL OR stddev_samp(net_flow) OVER w = 0 THEN 0 ELSE (net_flow - avg(net_flow) OVER w) / stddev_samp(net_flow) OVER w END AS z_net_flow,
    CASE WHEN stddev_samp(savings_rate) OVER w IS NULL OR stddev_samp(savings_rate) OVER w = 0 THEN 0 ELSE (savings_rate - avg(savings_rate) OVER w) / stddev_samp(savings_rate) OVER w END AS z_savings_rate,
    CASE WHEN stddev_samp(salary_sum) OVER w IS NULL OR stddev_samp(salary_sum) OVER w = 0 THEN 0 ELSE (salary_sum - avg(salary_sum) OVER w) / stddev_samp(salary_sum) OVER w END AS z_salary_sum,
    CASE WHEN stddev_samp(emi_sum) OVER w IS NULL OR stddev_samp(emi_sum) OVER w = 0 THEN 0 ELSE (emi_sum - avg(emi_sum) OVER w) / stddev_samp(emi_sum) OVER w END AS z_emi_sum,
    CASE WHEN stddev_samp(rent_sum) OVER w IS NULL OR stddev_samp(rent_sum) OVER w = 0 THEN 0 ELSE (rent_sum - avg(rent_sum) OVER w) / stddev_samp(rent_sum) OVER w END AS z_rent_sum,
    CASE WHEN stddev_samp(discretionary_sum) OVER w IS NULL OR stddev_samp(discretionary_sum) OVER w = 0 THEN 0 ELSE (discretionary_sum - avg(discretionary_sum) OVER w) / stddev_samp(discretionary_sum) OVER w END AS z_discretionary_sum,
    CASE WHEN stddev_samp(bounce_count) OVER w IS NULL OR stddev_samp(bounce_count) OVER w = 0 THEN 0 ELSE (bounce_count - avg(bounce_count) OVER w) / stddev_samp(bounce_count) OVER w END AS z_bounce_count,
    CASE WHEN stddev_samp(suspicious_count) OVER w IS NULL OR stddev_samp(suspicious_count) OVER w = 0 THEN 0 ELSE (suspicious_count - avg(suspicious_count) OVER w) / stddev_samp(suspicious_count) OVER w END AS z_suspicious_count,
    CASE WHEN stddev_samp(upi_share) OVER w IS NULL OR stddev_samp(upi_share) OVER w = 0 THEN 0 ELSE (upi_share - avg(upi_share) OVER w) / stddev_samp(upi_share) OVER w END AS z_upi_share,
    CASE WHEN stddev_samp(neft_share) OVER w IS NULL OR stddev_samp(neft_share) OVER w = 0 THEN 0 ELSE (neft_share - avg(neft_share) OVER w) / stddev_samp(neft_share) OVER w END AS z_neft_share,
    CASE WHEN stddev_samp(ecs_share) OVER w IS NULL OR stddev_samp(ecs_share) OVER w = 0 THEN 0 ELSE (ecs_share - avg(ecs_share) OVER w) / stddev_samp(ecs_share) OVER w END AS z_ecs_share
  FROM z WINDOW w AS (PARTITION BY customer_id)),
mz AS (SELECT *, greatest(abs(z_txn_count), abs(z_credit_sum), abs(z_debit_sum), abs(z_net_flow), abs(z_savings_rate),
         abs(z_salary_sum), abs(z_emi_sum), abs(z_rent_sum), abs(z_discretionary_sum), abs(z_bounce_count),
         abs(z_suspicious_count), abs(z_upi_share), abs(z_neft_share), abs(z_ecs_share)) AS month_max_z FROM zz)
SELECT customer_id, count(*) FILTER (WHERE round(month_max_z, 6) >= 2.5) AS anomaly_months_count,
  max(month_max_z) AS max_month_z, avg(month_max_z) AS mean_month_z, stddev_samp(month_max_z) AS std_month_z,
  max(abs(z_txn_count)) AS max_abs_z_txn_count, max(abs(z_credit_sum)) AS max_abs_z_credit_sum,
  max(abs(z_debit_sum)) AS max_abs_z_debit_sum, max(abs(z_net_flow)) AS max_abs_z_net_flow,
  max(abs(z_savings_rate)) AS max_abs_z_savings_rate, max(abs(z_salary_sum)) AS max_abs_z_salary_sum,
  max(abs(z_emi_sum)) AS max_abs_z_emi_sum, max(abs(z_rent_sum)) AS max_abs_z_rent_sum,
  max(abs(z_discretionary_sum)) AS max_abs_z_discretionary_sum, max(abs(z_bounce_count)) AS max_abs_z_bounce_count,
  max(abs(z_suspicious_count)) AS max_abs_z_suspicious_count, max(abs(z_upi_share)) AS max_abs_z_upi_share,
  max(abs(z_neft_share)) AS max_abs_z_neft_share, max(abs(z_ecs_share)) AS max_abs_z_ecs_share
FROM mz GROUP BY customer_id
