-- Per-class precision, recall, F1 and support of the stand-in score, with averages.
WITH scored AS (
  SELECT region, settlement_date, rrp, total_demand, id,
         CAST(CASE WHEN rrp > 300 THEN 1 ELSE 0 END AS INTEGER) AS label,
         CAST(least(greatest(floor((total_demand - 3000) / 50), 0), 100) AS INTEGER) AS k
  FROM price_store WHERE total_demand IS NOT NULL
)
, c AS (
  SELECT CAST(count(*) FILTER (WHERE label = 0 AND k <= 50) AS DOUBLE) AS tn,
         CAST(count(*) FILTER (WHERE label = 0 AND k > 50) AS DOUBLE) AS fp,
         CAST(count(*) FILTER (WHERE label = 1 AND k <= 50) AS DOUBLE) AS fn,
         CAST(count(*) FILTER (WHERE label = 1 AND k > 50) AS DOUBLE) AS tp
  FROM scored
), m AS (
  SELECT *, coalesce(tn / nullif(tn + fn, 0), 0) AS p0, coalesce(tn / nullif(tn + fp, 0), 0) AS r0,
         coalesce(tp / nullif(tp + fp, 0), 0) AS p1, coalesce(tp / nullif(tp + fn, 0), 0) AS r1,
         tn + fp + fn + tp AS n
  FROM c
), f AS (
  SELECT *, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS f0,
         coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS f1,
         coalesce((tn + fp) / nullif(n, 0), 0) AS w0, coalesce((tp + fn) / nullif(n, 0), 0) AS w1
  FROM m
)
SELECT '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, CAST(tn + fp AS BIGINT) AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, CAST(tp + fn AS BIGINT) FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, coalesce((tn + tp) / nullif(n, 0), 0), CAST(n AS BIGINT) FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, CAST(n AS BIGINT) FROM f
UNION ALL SELECT 'weighted avg', p0 * w0 + p1 * w1, r0 * w0 + r1 * w1, f0 * w0 + f1 * w1, CAST(n AS BIGINT) FROM f
