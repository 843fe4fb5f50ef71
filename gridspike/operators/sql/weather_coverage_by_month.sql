-- Per month: price rows with and without an hourly temperature, and extreme rows.
WITH j AS (
  SELECT strftime(p.settlement_date, '%Y-%m') AS month, w.temperature_2m
  FROM price_store p LEFT JOIN weather_store w ON date_trunc('hour', p.settlement_date) = w.nem_hour
)
SELECT month, CAST(count(*) AS BIGINT) AS rows, CAST(count(temperature_2m) AS BIGINT) AS with_weather,
       CAST(count(*) - count(temperature_2m) AS BIGINT) AS without_weather,
       CAST(count(*) FILTER (WHERE temperature_2m <= 5 OR temperature_2m >= 30) AS BIGINT) AS extreme_rows
FROM j GROUP BY 1 ORDER BY 1
