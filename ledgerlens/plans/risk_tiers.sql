WITH {typed_ledger},
{monthly},
{stress_signals},
{stress},
e AS (SELECT customer_id, avg(emi_to_income) AS e FROM monthly WHERE month BETWEEN DATE '2024-11-01' AND DATE '2025-01-01' GROUP BY 1),
j AS (SELECT s.customer_id, s.missed_emi_last3 AS missed, coalesce(e.e, 0) AS emi_to_income FROM stress s LEFT JOIN e USING (customer_id)),
t AS (SELECT *, CASE WHEN missed >= 2 OR emi_to_income > 0.55 THEN 'High stress'
                     WHEN missed = 1 OR emi_to_income > 0.4 THEN 'Early stress'
                     WHEN emi_to_income > 0.3 THEN 'Watch' ELSE 'Healthy' END AS risk_tier FROM j)
SELECT customer_id, missed, emi_to_income, risk_tier,
  CASE risk_tier WHEN 'Healthy' THEN 'No action needed.' WHEN 'Watch' THEN 'Send a gentle budgeting tip in-app.'
    WHEN 'Early stress' THEN 'Proactive outreach offering EMI restructuring, before any payment is missed.'
    ELSE 'Route to a human relationship manager - no automated penalty action.' END AS intervention
FROM t
