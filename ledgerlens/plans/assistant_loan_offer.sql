WITH {typed_ledger},
{monthly},
{profile},
{stress_signals},
{stress},
{behavior},
j AS (SELECT p.customer_id, p.monthly_declared_income, s.stress_level,
        coalesce(i.interest_personal, 0) AS ip, coalesce(i.interest_home, 0) AS ih,
        coalesce(i.interest_auto, 0) AS ia, coalesce(i.interest_mortgage, 0) AS im
      FROM profile p LEFT JOIN stress s USING (customer_id) LEFT JOIN interest i USING (customer_id)),
k AS (SELECT *, coalesce(stress_level = 'high', false) AS suppressed,
        CASE WHEN greatest(ip, ih, ia, im) = 0 THEN 'personal' WHEN ip = greatest(ip, ih, ia, im) THEN 'personal'
             WHEN ih = greatest(ip, ih, ia, im) THEN 'home' WHEN ia = greatest(ip, ih, ia, im) THEN 'auto' ELSE 'mortgage' END AS p
      FROM j)
SELECT customer_id, suppressed, CASE WHEN NOT suppressed THEN p END AS product,
  CASE WHEN NOT suppressed THEN coalesce(monthly_declared_income, 0)
       * CASE p WHEN 'personal' THEN 12 WHEN 'home' THEN 60 WHEN 'auto' THEN 24 ELSE 36 END END AS amount
FROM k
