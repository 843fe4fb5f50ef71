-- Per wall-clock hour: rows, negative count and share, mean negative price.
SELECT CAST(hour(settlement_date) AS INTEGER) AS hour_of_day,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE rrp < 0) AS BIGINT) AS negative_count,
       CAST(count(*) FILTER (WHERE rrp < 0) AS DOUBLE) / count(*) AS negative_share,
       CAST(sum(rrp) FILTER (WHERE rrp < 0) * 100 AS DOUBLE)
         / (100 * count(rrp) FILTER (WHERE rrp < 0)) AS avg_negative_price
FROM price_store GROUP BY 1
