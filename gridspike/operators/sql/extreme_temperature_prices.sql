-- Mean price and spike rate for extreme against mild temperatures, in and out of peak.
SELECT is_temp_extreme, is_peak_hour, CAST(count(*) AS BIGINT) AS rows,
       CAST(sum(rrp) * 100 AS DOUBLE) / (100 * count(rrp)) AS avg_price,
       avg(CAST(is_spike AS DOUBLE)) AS spike_rate,
       CAST(count(*) FILTER (WHERE temperature_2m IS NULL) AS BIGINT) AS no_weather_rows
FROM {{build_feature_table}} GROUP BY 1, 2
