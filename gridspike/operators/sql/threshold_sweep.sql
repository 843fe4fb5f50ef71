-- Alerts (score at or above t), caught spikes, precision and recall per threshold.
WITH scored AS (
  SELECT region, settlement_date, rrp, total_demand, id,
         CAST(CASE WHEN rrp > 300 THEN 1 ELSE 0 END AS INTEGER) AS label,
         CAST(least(greatest(floor((total_demand - 3000) / 50), 0), 100) AS INTEGER) AS k
  FROM price_store WHERE total_demand IS NOT NULL
)
, t(threshold, cut) AS (
  VALUES (0.5, 50), (0.6, 60), (0.7, 70), (0.8, 80), (0.9, 90), (0.95, 95), (0.99, 99)
), a AS (
  SELECT CAST(t.threshold AS DOUBLE) AS threshold,
         CAST(count(s.k) AS BIGINT) AS alerts,
         CAST(count(s.k) FILTER (WHERE s.label = 1) AS BIGINT) AS caught
  FROM t LEFT JOIN scored s ON s.k >= t.cut GROUP BY t.threshold
), p AS (SELECT count(*) FILTER (WHERE label = 1) AS spikes FROM scored)
SELECT threshold, alerts, caught,
       coalesce(CAST(caught AS DOUBLE) / nullif(alerts, 0), 0) AS precision,
       coalesce(CAST(caught AS DOUBLE) / nullif(spikes, 0), 0) AS recall
FROM a, p ORDER BY threshold
