-- Per yyyy-MM month: rounded mean price (cents) and demand (whole MW), spike and negative counts.
WITH g AS (
  SELECT strftime(settlement_date, '%Y-%m') AS month,
         CAST(sum(rrp) * 100 AS HUGEINT) AS s, count(rrp) AS n,
         CAST(sum(total_demand) * 100 AS HUGEINT) AS ds, count(total_demand) AS dn,
         CAST(count(*) FILTER (WHERE rrp > 300) AS BIGINT) AS spike_count,
         CAST(count(*) FILTER (WHERE rrp < 0) AS BIGINT) AS negative_count
  FROM price_store GROUP BY 1
)
SELECT month,
       CAST(CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) AS avg_price,
       CAST(sign(ds) * ((2 * abs(ds) + 100 * dn) // (200 * dn)) AS DECIMAL(10,0)) AS avg_demand,
       spike_count, negative_count
FROM g ORDER BY month
