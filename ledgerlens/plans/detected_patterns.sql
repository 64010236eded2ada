WITH {typed_ledger},
{monthly},
{monthly_all},
{stress_signals},
{stress},
m AS (SELECT customer_id,
        sum(bounce_count) OVER (PARTITION BY customer_id ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) >= 2 AS b,
        salary_sum > 0 AS sal,
        salary_sum = 0 AND lag(salary_sum) OVER (PARTITION BY customer_id ORDER BY month) = 0 AS gap,
        savings_rate < -0.1 AND lag(savings_rate) OVER (PARTITION BY customer_id ORDER BY month) < -0.1 AS drp
      FROM monthly_all),
per AS (SELECT customer_id, CAST(bool_or(b) AS INTEGER) AS hard_bounce,
          CAST(count(*) FILTER (WHERE sal) >= 4 AND coalesce(bool_or(gap), false) AS INTEGER) AS hard_income_gap,
          CAST(coalesce(bool_or(drp), false) AS INTEGER) AS hard_savings_drop
        FROM m GROUP BY customer_id),
wd AS (SELECT DISTINCT customer_id, 1 AS hard_wd FROM typed_ledger WHERE true_category = 'window_dressing'),
j AS (SELECT s.customer_id, coalesce(hard_bounce, 0) AS hard_bounce, coalesce(hard_income_gap, 0) AS hard_income_gap,
        coalesce(hard_savings_drop, 0) AS hard_savings_drop, coalesce(hard_wd, 0) AS hard_wd, s.is_stressed AS hard_stress
      FROM stress s LEFT JOIN per USING (customer_id) LEFT JOIN wd USING (customer_id)),
h AS (SELECT *, hard_bounce + hard_income_gap + hard_savings_drop + hard_wd + hard_stress AS c FROM j)
SELECT customer_id, list_filter([
    CASE WHEN hard_bounce = 1 THEN 'Missed payments (bounced transactions)' END,
    CASE WHEN hard_income_gap = 1 THEN 'Gap in monthly salary credits' END,
    CASE WHEN hard_savings_drop = 1 THEN 'Savings dropped sharply for 2+ months' END,
    CASE WHEN hard_wd = 1 THEN 'Possible round-trip fund transfers at year-end' END,
    CASE WHEN hard_stress = 1 THEN 'Combined financial stress signals' END], lambda x: x IS NOT NULL) AS patterns
FROM h WHERE c >= 1
