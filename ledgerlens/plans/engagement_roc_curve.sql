WITH {behavior},
{applied},
r AS (SELECT round(f.engagement_score, 6) AS s, a.applied AS y FROM funnel f JOIN applied a USING (customer_id) WHERE a.applied IS NOT NULL),
g AS (SELECT s, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg FROM r GROUP BY s),
c AS (SELECT s, pos, neg, sum(pos) OVER (ORDER BY s DESC) AS tp, sum(neg) OVER (ORDER BY s DESC) AS fp,
        (SELECT sum(pos) FROM g) AS P, (SELECT sum(neg) FROM g) AS N FROM g),
m AS (SELECT CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(pos * (N - fp + 0.5 * neg)) / (max(P) * max(N)) END AS auc,
        sum(CASE WHEN P > 0 THEN pos / P * tp / (tp + fp) END) AS average_precision FROM c)
SELECT s AS threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
  CASE WHEN P > 0 AND N > 0 THEN tp / P END AS tpr, CASE WHEN P > 0 AND N > 0 THEN fp / N END AS fpr,
  tp / (tp + fp) AS precision, CASE WHEN P > 0 AND N > 0 THEN tp / P END AS recall, auc, average_precision
FROM c, m
