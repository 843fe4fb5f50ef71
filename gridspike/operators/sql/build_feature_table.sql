-- The 15-column feature table: calendar, row-based lag and rolling price per series, weather.
WITH lagged AS (
  SELECT p.*,
         lag(rrp) OVER (PARTITION BY region ORDER BY settlement_date, id) AS rrp_prev_interval,
         CAST(sum(rrp) OVER f * 100 AS DOUBLE) / (100 * count(rrp) OVER f) AS rrp_rolling_1hr
  FROM price_store p
  WINDOW f AS (PARTITION BY region ORDER BY settlement_date, id ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
), features AS (
  SELECT l.settlement_date, l.region, l.total_demand, l.rrp,
         CAST(hour(l.settlement_date) AS INTEGER) AS hour_of_day,
         CAST(month(l.settlement_date) AS INTEGER) AS month_num,
         CASE WHEN dayofweek(l.settlement_date) IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS day_type,
         CASE WHEN month(l.settlement_date) IN (12, 1, 2) THEN 'summer'
              WHEN month(l.settlement_date) IN (3, 4, 5) THEN 'autumn'
              WHEN month(l.settlement_date) IN (6, 7, 8) THEN 'winter' ELSE 'spring' END AS season,
         CAST(CASE WHEN hour(l.settlement_date) BETWEEN 17 AND 20 THEN 1 ELSE 0 END AS INTEGER) AS is_peak_hour,
         l.rrp_prev_interval, l.rrp_rolling_1hr,
         CAST(CASE WHEN l.settlement_date >= TIMESTAMP '2025-06-01 00:00:00'
                    AND l.settlement_date < TIMESTAMP '2025-07-01 00:00:00' THEN 1 ELSE 0 END AS INTEGER)
           AS is_known_outage_period,
         CAST(CASE WHEN l.rrp > 300 THEN 1 ELSE 0 END AS INTEGER) AS is_spike,
         w.temperature_2m,
         CAST(CASE WHEN w.temperature_2m <= 5 OR w.temperature_2m >= 30 THEN 1 ELSE 0 END AS INTEGER)
           AS is_temp_extreme
  FROM lagged l LEFT JOIN weather_store w ON date_trunc('hour', l.settlement_date) = w.nem_hour
)
SELECT * FROM features
