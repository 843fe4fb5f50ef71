-- Each stored price row with the temperature of its wall-clock hour.
SELECT p.region, p.settlement_date, date_trunc('hour', p.settlement_date) AS nem_hour,
       w.temperature_2m,
       CAST(CASE WHEN w.temperature_2m <= 5 OR w.temperature_2m >= 30 THEN 1 ELSE 0 END AS INTEGER)
         AS is_temp_extreme
FROM price_store p LEFT JOIN weather_store w ON date_trunc('hour', p.settlement_date) = w.nem_hour
