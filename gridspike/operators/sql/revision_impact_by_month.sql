-- Per series and month: what changes if the newest landed price replaced the stored one.
WITH lines AS (
  SELECT p.*, l.landed_at FROM {{parse_price_lines}} p
  JOIN (SELECT batch_id, min(landed_at) AS landed_at FROM price_landing GROUP BY batch_id) l ON p.batch_id = l.batch_id
), good AS (
  SELECT * FROM lines WHERE batch_id NOT IN (SELECT batch_id FROM lines WHERE NOT valid)
), newest AS (
  SELECT region, settlement_date, arg_max(rrp, (landed_at, batch_id, line_no)) AS newest
  FROM good WHERE rrp IS NOT NULL GROUP BY 1, 2
), stored AS (
  SELECT region, settlement_date, rrp FROM price_store
  UNION ALL
  SELECT region, settlement_date, rrp FROM {{first_landed_prices}} f
  WHERE NOT EXISTS (FROM price_store p WHERE p.region = f.region AND p.settlement_date = f.settlement_date)
), compared AS (
  SELECT s.region, strftime(s.settlement_date, '%Y-%m') AS month, s.rrp, coalesce(n.newest, s.rrp) AS newest
  FROM stored s LEFT JOIN newest n ON s.region = n.region AND s.settlement_date = n.settlement_date
)
SELECT region, month, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE newest IS DISTINCT FROM rrp) AS BIGINT) AS revised,
       CAST(sum(rrp) * 100 AS DOUBLE) / (100 * count(rrp)) AS avg_price,
       CAST(sum(newest) * 100 AS DOUBLE) / (100 * count(newest)) AS newest_avg_price,
       CAST(count(*) FILTER (WHERE newest > 300 AND NOT coalesce(rrp > 300, false)) AS BIGINT) AS spikes_gained,
       CAST(count(*) FILTER (WHERE rrp > 300 AND NOT coalesce(newest > 300, false)) AS BIGINT) AS spikes_lost
FROM compared GROUP BY 1, 2
