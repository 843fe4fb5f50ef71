-- Unrounded exact mean price per wall-clock hour with the evening peak marked.
SELECT CAST(hour(settlement_date) AS INTEGER) AS hour_of_day,
       CAST(sum(rrp) * 100 AS DOUBLE) / (100 * count(rrp)) AS avg_price,
       hour(settlement_date) BETWEEN 17 AND 20 AS is_peak
FROM price_store GROUP BY 1, 3 ORDER BY 1
