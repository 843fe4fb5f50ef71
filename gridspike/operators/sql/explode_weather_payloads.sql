-- Hourly rows of every reply with equal-length arrays, shifted to market time.
WITH entries AS (
  SELECT payload_id, fetched_at, i - 1 AS position, hourly.time[i] AS t, hourly.temperature_2m[i] AS v
  FROM weather_payloads, generate_series(1, len(hourly.time)) AS g(i)
  WHERE hourly IS NOT NULL AND hourly.time IS NOT NULL AND hourly.temperature_2m IS NOT NULL
    AND len(hourly.time) = len(hourly.temperature_2m)
), parsed AS (
  SELECT *, CASE WHEN regexp_matches(t, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}$')
                 THEN TRY_CAST(replace(t, 'T', ' ') || ':00' AS TIMESTAMP) END AS utc
  FROM entries
)
SELECT payload_id, fetched_at, CAST(position AS INTEGER) AS position, utc AS utc_time,
       utc + INTERVAL 10 HOUR AS nem_hour, v AS temperature_2m
FROM parsed
