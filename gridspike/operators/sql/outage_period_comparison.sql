-- Inside against outside the known outage month (half-open June 2025).
WITH f AS (
  SELECT CASE WHEN settlement_date >= TIMESTAMP '2025-06-01 00:00:00'
               AND settlement_date < TIMESTAMP '2025-07-01 00:00:00' THEN 1 ELSE 0 END
           AS is_known_outage_period, rrp
  FROM price_store
)
SELECT CAST(is_known_outage_period AS INTEGER) AS is_known_outage_period,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(sum(rrp) * 100 AS DOUBLE) / (100 * count(rrp)) AS avg_price,
       max(rrp) AS max_price,
       CAST(count(*) FILTER (WHERE rrp > 300) AS BIGINT) AS spikes,
       CAST(count(*) FILTER (WHERE rrp > 300) AS DOUBLE) / count(*) AS spike_rate
FROM f GROUP BY 1
