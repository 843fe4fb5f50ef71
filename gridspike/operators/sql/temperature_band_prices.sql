-- Mean price and spike rate per 5-degree temperature band and peak flag; no temperature is the NULL band.
WITH j AS (
  SELECT p.rrp, CAST(floor(w.temperature_2m / 5) * 5 AS INTEGER) AS band_low,
         CAST(CASE WHEN hour(p.settlement_date) BETWEEN 17 AND 20 THEN 1 ELSE 0 END AS INTEGER) AS is_peak_hour
  FROM price_store p LEFT JOIN weather_store w ON date_trunc('hour', p.settlement_date) = w.nem_hour
)
SELECT band_low, is_peak_hour, CAST(count(*) AS BIGINT) AS rows,
       CAST(sum(rrp) * 100 AS DOUBLE) / (100 * count(rrp)) AS avg_price,
       avg(CASE WHEN rrp > 300 THEN 1.0 ELSE 0.0 END) AS spike_rate
FROM j GROUP BY 1, 2
