-- The stored hourly table after applying accepted replies, newest reply winning.
WITH entries AS (
  SELECT payload_id, fetched_at, i - 1 AS position, hourly.time[i] AS t, hourly.temperature_2m[i] AS v
  FROM weather_payloads, generate_series(1, len(hourly.time)) AS g(i)
  WHERE hourly IS NOT NULL AND hourly.time IS NOT NULL AND hourly.temperature_2m IS NOT NULL
    AND len(hourly.time) = len(hourly.temperature_2m)
), parsed AS (
  SELECT *, CASE WHEN regexp_matches(t, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}$')
                 THEN TRY_CAST(replace(t, 'T', ' ') || ':00' AS TIMESTAMP) END AS utc
  FROM entries
), per_reply AS (
  SELECT payload_id,
         bool_or(t IS NULL OR utc IS NULL) AS bad_time,
         count(DISTINCT utc) < count(*) AS repeated_hour,
         coalesce(bool_or(v IS NOT NULL AND abs(round(CAST(v AS DECIMAL(20,6)), 2)) >= 1000), false) AS out_of_range
  FROM parsed GROUP BY payload_id
), checked AS (
  SELECT w.payload_id, w.fetched_at,
         CASE WHEN w.hourly IS NULL OR w.hourly.time IS NULL OR w.hourly.temperature_2m IS NULL THEN 'missing_hourly'
              WHEN len(w.hourly.time) <> len(w.hourly.temperature_2m) THEN 'length_mismatch'
              WHEN coalesce(p.bad_time, false) THEN 'bad_time'
              WHEN coalesce(p.repeated_hour, false) THEN 'repeated_hour'
              WHEN coalesce(p.out_of_range, false) THEN 'temperature_out_of_range' END AS reason,
         CASE WHEN w.hourly IS NOT NULL AND w.hourly.time IS NOT NULL THEN CAST(len(w.hourly.time) AS INTEGER) END AS entries
  FROM weather_payloads w LEFT JOIN per_reply p ON w.payload_id = p.payload_id
), readings AS (
  SELECT p.payload_id, p.fetched_at, p.utc + INTERVAL 10 HOUR AS nem_hour,
         CAST(round(CAST(p.v AS DECIMAL(20,6)), 2) AS DECIMAL(5,2)) AS temperature_2m
  FROM parsed p JOIN checked c ON p.payload_id = c.payload_id
  WHERE c.reason IS NULL AND p.v IS NOT NULL
), newest AS (
  SELECT nem_hour, temperature_2m FROM readings
  QUALIFY row_number() OVER (PARTITION BY nem_hour ORDER BY fetched_at DESC, payload_id DESC) = 1
), loaded AS (
  SELECT nem_hour, temperature_2m FROM weather_store WHERE nem_hour NOT IN (SELECT nem_hour FROM newest)
  UNION ALL SELECT nem_hour, temperature_2m FROM newest
)
SELECT nem_hour, temperature_2m FROM loaded
