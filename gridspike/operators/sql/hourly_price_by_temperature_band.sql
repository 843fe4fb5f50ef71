-- Mean price and spike rate per hour of day and 5-degree temperature band; no temperature is the NULL band.
WITH j AS (
  SELECT p.rrp, CAST(hour(p.settlement_date) AS INTEGER) AS hour_of_day,
         CAST(floor(w.temperature_2m / 5) * 5 AS INTEGER) AS band_low
  FROM price_store p LEFT JOIN weather_store w ON date_trunc('hour', p.settlement_date) = w.nem_hour
)
SELECT hour_of_day, band_low, CAST(count(*) AS BIGINT) AS rows,
       CAST(sum(rrp) * 100 AS DOUBLE) / (100 * count(rrp)) AS avg_price,
       CAST(count(*) FILTER (WHERE rrp > 300) AS BIGINT) AS spike_count,
       CAST(count(*) FILTER (WHERE rrp > 300) AS DOUBLE) / count(*) AS spike_rate
FROM j GROUP BY 1, 2
