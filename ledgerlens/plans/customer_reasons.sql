WITH {typed_ledger},
{monthly},
{profile},
{snapshot},
{regularity},
c AS (SELECT p.customer_id, list_filter([
        CASE WHEN coalesce(s.savings_rate_mean_7, 0) > 0.3 THEN 'regular_saver' END,
        CASE WHEN coalesce(r.salary_months_present, 0) >= 12 THEN 'steady_salary' END,
        CASE WHEN p.has_any_existing_loan = 0 THEN 'no_existing_loans' END], lambda x: x IS NOT NULL) AS codes
      FROM profile p LEFT JOIN snapshot s USING (customer_id) LEFT JOIN regularity r USING (customer_id))
SELECT customer_id, CASE WHEN len(codes) = 0 THEN ['overall_profile'] ELSE codes[1:4] END AS reasons FROM c
