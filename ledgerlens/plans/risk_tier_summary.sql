WITH {typed_ledger},
{monthly},
{stress_signals},
{stress},
e AS (SELECT customer_id, avg(emi_to_income) AS e FROM monthly WHERE month BETWEEN DATE '2024-11-01' AND DATE '2025-01-01' GROUP BY 1),
t AS (SELECT CASE WHEN s.missed_emi_last3 >= 2 OR coalesce(e.e, 0) > 0.55 THEN 'High stress'
                  WHEN s.missed_emi_last3 = 1 OR coalesce(e.e, 0) > 0.4 THEN 'Early stress'
                  WHEN coalesce(e.e, 0) > 0.3 THEN 'Watch' ELSE 'Healthy' END AS risk_tier
      FROM stress s LEFT JOIN e USING (customer_id)),
tiers AS (SELECT * FROM (VALUES (1, 'Healthy', false), (2, 'Watch', false), (3, 'Early stress', true), (4, 'High stress', true))
          v(tier_order, risk_tier, needs_attention))
SELECT tier_order, risk_tier, CAST((SELECT count(*) FROM t WHERE t.risk_tier = tiers.risk_tier) AS BIGINT) AS customers, needs_attention
FROM tiers
