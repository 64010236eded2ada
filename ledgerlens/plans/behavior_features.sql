WITH {behavior}
SELECT * FROM activity JOIN interest USING (customer_id) JOIN funnel USING (customer_id)
