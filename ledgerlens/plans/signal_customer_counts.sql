WITH cats AS (SELECT * FROM (VALUES ('bounce'), ('window_dressing'), ('suspicious')) v(category)),
r AS (SELECT true_category AS category, customer_id, narration_raw FROM transaction_ledger
      WHERE true_category IN ('bounce', 'window_dressing', 'suspicious')),
top AS (SELECT category, narration_raw AS top_narration FROM (
          SELECT category, narration_raw, row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, narration_raw) AS k
          FROM r WHERE narration_raw IS NOT NULL GROUP BY category, narration_raw) t WHERE k = 1)
SELECT cats.category, CAST(coalesce(s.customers, 0) AS BIGINT) AS customers, CAST(coalesce(s.rows, 0) AS BIGINT) AS rows, top.top_narration
FROM cats LEFT JOIN (SELECT category, count(DISTINCT customer_id) AS customers, count(*) AS rows FROM r GROUP BY category) s USING (category)
LEFT JOIN top USING (category)
