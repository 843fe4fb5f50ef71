-- Spike count and rate per southern season and day type.
WITH f AS (
  SELECT CASE WHEN month(settlement_date) IN (12, 1, 2) THEN 'summer'
              WHEN month(settlement_date) IN (3, 4, 5) THEN 'autumn'
              WHEN month(settlement_date) IN (6, 7, 8) THEN 'winter'
              ELSE 'spring' END AS season,
         CASE WHEN dayofweek(settlement_date) IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS day_type,
         rrp
  FROM price_store
)
SELECT season, day_type, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE rrp > 300) AS BIGINT) AS spikes,
       CAST(count(*) FILTER (WHERE rrp > 300) AS DOUBLE) / count(*) AS spike_rate,
       CAST(sum(rrp) * 100 AS DOUBLE) / (100 * count(rrp)) AS avg_price
FROM f GROUP BY 1, 2
