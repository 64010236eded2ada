WITH {typed_ledger},
{monthly},
{snapshot},
{stress_signals},
{stress},
g AS (SELECT customer_id, avg(savings_rate) AS s, avg(net_flow) AS net FROM monthly GROUP BY customer_id),
j AS (SELECT g.*, coalesce(sn.emi_to_income_mean_7, 0) AS e, st.is_stressed AS stressed,
        CASE WHEN 12 * net > 0 THEN 12 * net END AS projection_12m
      FROM g LEFT JOIN snapshot sn USING (customer_id) LEFT JOIN stress st USING (customer_id))
SELECT customer_id, stressed,
  CASE WHEN stressed = 1 THEN list_filter([
         CASE WHEN s < 0 THEN 'overspending' WHEN s < 0.1 THEN 'thin_savings' END,
         CASE WHEN e > 0.4 THEN 'high_emi' END, 'build_buffer'], lambda x: x IS NOT NULL)
       ELSE list_filter([
         CASE WHEN s > 0.3 THEN 'strong_saver' WHEN s > 0.1 THEN 'steady_saver' WHEN s >= 0 THEN 'modest_saver' END,
         CASE WHEN e < 0.2 THEN 'low_emi' WHEN e < 0.4 THEN 'moderate_emi' END,
         CASE WHEN projection_12m IS NOT NULL THEN 'projection' END], lambda x: x IS NOT NULL) END AS observations,
  projection_12m
FROM j
