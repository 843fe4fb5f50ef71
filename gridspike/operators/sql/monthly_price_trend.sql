-- Unrounded exact mean price per month, without the trailing partial month.
SELECT strftime(settlement_date, '%Y-%m') AS year_month,
       CAST(sum(rrp) * 100 AS DOUBLE) / (100 * count(rrp)) AS avg_price
FROM price_store
WHERE strftime(settlement_date, '%Y-%m') <> '2026-07'
GROUP BY 1 ORDER BY 1
