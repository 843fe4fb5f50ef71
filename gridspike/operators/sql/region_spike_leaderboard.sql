-- The ten series with most spikes, ties by region, ranked 1 to 10.
WITH g AS (
  SELECT region, CAST(count(*) FILTER (WHERE rrp > 300) AS BIGINT) AS spike_count,
         CAST(count(*) AS BIGINT) AS rows
  FROM price_store GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY spike_count DESC, region) AS INTEGER) AS rank,
       region, spike_count, rows, CAST(spike_count AS DOUBLE) / rows AS spike_rate
FROM g ORDER BY rank LIMIT 10
