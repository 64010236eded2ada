WITH {typed_ledger},
{monthly},
{regularity},
{stress_signals},
{stress},
j AS (SELECT s.stress_level, coalesce(r.has_bounce, 0) AS has_bounce FROM stress s LEFT JOIN regularity r USING (customer_id))
SELECT stress_level, count(*) AS customers, count(*) / (SELECT count(*) FROM j) AS share, avg(has_bounce) AS bounce_rate
FROM j GROUP BY stress_level
