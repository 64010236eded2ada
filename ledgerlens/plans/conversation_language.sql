WITH u AS (SELECT DISTINCT * FROM chat_turns WHERE role = 'user'),
o AS (SELECT *, row_number() OVER (PARTITION BY conv_id ORDER BY turn, sent_at, text NULLS FIRST) AS k FROM u),
c AS (SELECT conv_id, min(k) FILTER (WHERE trim(text) IN ('1', '2', '3', '4', '5')) AS ck, count(*) AS n FROM o GROUP BY conv_id)
SELECT c.conv_id,
  CASE trim(o.text) WHEN '1' THEN 'en' WHEN '2' THEN 'hi' WHEN '3' THEN 'ta' WHEN '4' THEN 'mr' WHEN '5' THEN 'bn' END AS language,
  CAST(coalesce(c.ck, c.n) AS BIGINT) AS attempts
FROM c LEFT JOIN o ON o.conv_id = c.conv_id AND o.k = c.ck
