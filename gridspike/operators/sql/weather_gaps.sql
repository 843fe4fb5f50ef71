-- Runs of market hours in the price span without a stored temperature.
WITH hours AS (
  SELECT generate_series AS nem_hour
  FROM generate_series(TIMESTAMP '2025-06-01 00:00:00', TIMESTAMP '2026-07-01 00:00:00', INTERVAL 1 HOUR)
), missing AS (
  SELECT h.nem_hour FROM hours h
  WHERE h.nem_hour NOT IN (SELECT nem_hour FROM weather_store WHERE temperature_2m IS NOT NULL)
), runs AS (
  SELECT nem_hour,
         date_diff('hour', TIMESTAMP '2025-06-01 00:00:00', nem_hour) - row_number() OVER (ORDER BY nem_hour) AS run
  FROM missing
)
SELECT min(nem_hour) AS gap_start, max(nem_hour) AS gap_end, CAST(count(*) AS BIGINT) AS hours
FROM runs GROUP BY run
