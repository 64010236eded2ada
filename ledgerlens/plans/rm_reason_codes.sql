WITH {typed_ledger},
{monthly},
{profile},
{snapshot},
{regularity},
{behavior},
j AS (SELECT p.*, coalesce(f.engagement_score, 0) AS e, coalesce(i.interest_home, 0) AS ih, coalesce(i.interest_auto, 0) AS ia,
        coalesce(i.interest_personal, 0) AS ip, coalesce(i.interest_mortgage, 0) AS im,
        coalesce(s.savings_rate_mean_7, 0) AS sr, coalesce(r.salary_months_present, 0) AS smp
      FROM profile p LEFT JOIN funnel f USING (customer_id) LEFT JOIN interest i USING (customer_id)
      LEFT JOIN snapshot s USING (customer_id) LEFT JOIN regularity r USING (customer_id)),
c AS (SELECT customer_id, list_filter([
        CASE WHEN e > 2.5 THEN 'active_app_user' END, CASE WHEN ih > 0 THEN 'viewed_home' END,
        CASE WHEN ia > 0 THEN 'viewed_auto' END, CASE WHEN ip > 0 THEN 'viewed_personal' END,
        CASE WHEN im > 0 THEN 'viewed_mortgage' END, CASE WHEN sr > 0.3 THEN 'high_savings' END,
        CASE WHEN smp >= 12 THEN 'salary_12_months' END, CASE WHEN has_any_existing_loan = 0 THEN 'no_existing_loan' END,
        CASE WHEN bureau_score_proxy >= 750 THEN 'bureau_750' END], lambda x: x IS NOT NULL) AS codes FROM j)
SELECT customer_id, CASE WHEN len(codes) = 0 THEN ['standard_profile'] ELSE codes[1:5] END AS reasons FROM c
