-- Headline figures over all stored rows.
SELECT CAST(sum(rrp) * 100 AS DOUBLE) / (100 * count(rrp)) AS avg_price,
       max(rrp) AS max_price,
       CAST(count(*) FILTER (WHERE rrp > 300) AS BIGINT) AS spike_count,
       CAST(count(*) AS BIGINT) AS interval_count
FROM price_store
