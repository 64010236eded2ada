WITH {typed_ledger},
{monthly},
{monthly_all},
{profile},
{snapshot},
{regularity},
{life_stage},
{stress_signals},
{stress},
m AS (SELECT customer_id,
        sum(bounce_count) OVER (PARTITION BY customer_id ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) >= 2 AS b,
        salary_sum > 0 AS sal,
        salary_sum = 0 AND lag(salary_sum) OVER (PARTITION BY customer_id ORDER BY month) = 0 AS gap,
        savings_rate < -0.1 AND lag(savings_rate) OVER (PARTITION BY customer_id ORDER BY month) < -0.1 AS drp
      FROM monthly_all),
per AS (SELECT customer_id, CAST(bool_or(b) AS INTEGER) AS hb,
          CAST(count(*) FILTER (WHERE sal) >= 4 AND coalesce(bool_or(gap), false) AS INTEGER) AS hg,
          CAST(coalesce(bool_or(drp), false) AS INTEGER) AS hs FROM m GROUP BY customer_id),
wd AS (SELECT DISTINCT customer_id, 1 AS hw FROM typed_ledger WHERE true_category = 'window_dressing'),
hard AS (SELECT s.customer_id, coalesce(hb, 0) + coalesce(hg, 0) + coalesce(hs, 0) + coalesce(hw, 0) + s.is_stressed AS hard_flag_count
         FROM stress s LEFT JOIN per USING (customer_id) LEFT JOIN wd USING (customer_id)),
flows AS (SELECT customer_id, avg(credit_sum) AS avg_credit_6m, avg(debit_sum) AS avg_debit_6m, sum(bounce_count) AS b6
          FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY month DESC) AS r FROM monthly) x
          WHERE r <= 6 GROUP BY customer_id)
SELECT c.customer_id, c.age, c.occupation_type, c.declared_annual_income, c.bureau_score_proxy, s.stress_level, s.stress_score,
  l.life_stage, l.is_loan_target, h.hard_flag_count, f.avg_credit_6m, f.avg_debit_6m, CAST(coalesce(f.b6, 0) AS BIGINT) AS bounces_6m
FROM (SELECT DISTINCT * FROM customer_master) c LEFT JOIN stress s USING (customer_id) LEFT JOIN life_stage l USING (customer_id)
LEFT JOIN hard h USING (customer_id) LEFT JOIN flows f USING (customer_id)
