-- Per series and calendar day: count, exact mean, low, high, spikes and negatives.
SELECT region, CAST(settlement_date AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS intervals,
       CAST(sum(rrp) * 100 AS DOUBLE) / (100 * count(rrp)) AS avg_price,
       min(rrp) AS min_price, max(rrp) AS max_price,
       CAST(count(*) FILTER (WHERE rrp > 300) AS BIGINT) AS spike_count,
       CAST(count(*) FILTER (WHERE rrp < 0) AS BIGINT) AS negative_count
FROM price_store GROUP BY 1, 2
