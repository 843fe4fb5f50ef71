-- Rounded exact mean price and spike count per wall-clock hour, dearest first.
WITH g AS (
  SELECT CAST(hour(settlement_date) AS INTEGER) AS hour_of_day,
         CAST(sum(rrp) * 100 AS HUGEINT) AS s, count(rrp) AS n,
         CAST(count(*) FILTER (WHERE rrp > 300) AS BIGINT) AS spike_count
  FROM price_store GROUP BY 1
)
SELECT hour_of_day,
       CAST(CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) AS avg_price,
       spike_count
FROM g ORDER BY avg_price DESC NULLS FIRST, hour_of_day
