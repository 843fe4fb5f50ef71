-- Rounded exact mean price, spike count and rows per series and wall-clock hour.
WITH g AS (
  SELECT region, CAST(hour(settlement_date) AS INTEGER) AS hour_of_day,
         CAST(sum(rrp) * 100 AS HUGEINT) AS s, count(rrp) AS n,
         CAST(count(*) FILTER (WHERE rrp > 300) AS BIGINT) AS spike_count,
         CAST(count(*) AS BIGINT) AS rows
  FROM price_store GROUP BY 1, 2
)
SELECT region, hour_of_day,
       CAST(CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) AS avg_price,
       spike_count, rows
FROM g
