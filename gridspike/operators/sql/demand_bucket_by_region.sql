-- Rounded exact mean price, rows and spikes per series and demand bucket.
WITH b AS (
  SELECT region,
         CASE WHEN total_demand < 4500 THEN 'Low demand'
              WHEN total_demand < 6000 THEN 'Medium demand'
              ELSE 'High demand' END AS demand_bucket, rrp
  FROM price_store
), g AS (
  SELECT region, demand_bucket, CAST(sum(rrp) * 100 AS HUGEINT) AS s, count(rrp) AS n,
         CAST(count(*) AS BIGINT) AS interval_count,
         CAST(count(*) FILTER (WHERE rrp > 300) AS BIGINT) AS spike_count
  FROM b GROUP BY 1, 2
)
SELECT region, demand_bucket,
       CAST(CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) AS avg_price,
       interval_count, spike_count
FROM g
