-- Calendar parts and flags of each stored stamp, from the wall clock.
SELECT region, settlement_date,
       CAST(hour(settlement_date) AS INTEGER) AS hour_of_day,
       CAST(month(settlement_date) AS INTEGER) AS month_num,
       CAST(dayofweek(settlement_date) AS INTEGER) AS day_of_week,
       CAST(settlement_date AS DATE) AS calendar_day,
       strftime(settlement_date, '%Y-%m') AS year_month,
       dayname(settlement_date) AS weekday_name,
       CASE WHEN dayofweek(settlement_date) IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS day_type,
       CASE WHEN month(settlement_date) IN (12, 1, 2) THEN 'summer'
            WHEN month(settlement_date) IN (3, 4, 5) THEN 'autumn'
            WHEN month(settlement_date) IN (6, 7, 8) THEN 'winter' ELSE 'spring' END AS season,
       CAST(CASE WHEN hour(settlement_date) BETWEEN 17 AND 20 THEN 1 ELSE 0 END AS INTEGER) AS is_peak_hour,
       CAST(CASE WHEN settlement_date >= TIMESTAMP '2025-06-01 00:00:00'
                  AND settlement_date < TIMESTAMP '2025-07-01 00:00:00' THEN 1 ELSE 0 END AS INTEGER)
         AS is_known_outage_period
FROM price_store
