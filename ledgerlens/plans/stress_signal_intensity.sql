WITH {typed_ledger},
{monthly},
{stress_signals},
{stress},
l AS (SELECT customer_id, 'missed_payments' AS signal, z_bounce AS z FROM stress
      UNION ALL SELECT customer_id, 'savings_trend', z_savings FROM stress
      UNION ALL SELECT customer_id, 'unusual_spending', z_discretionary FROM stress
      UNION ALL SELECT customer_id, 'salary_trend', z_salary FROM stress)
SELECT customer_id, signal, z, least(1, greatest(0, z / 5)) AS intensity FROM l
