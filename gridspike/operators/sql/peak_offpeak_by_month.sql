-- Per month: rows, exact mean price and spikes in and out of hours 17-20.
WITH f AS (
  SELECT strftime(settlement_date, '%Y-%m') AS month,
         hour(settlement_date) BETWEEN 17 AND 20 AS peak, rrp
  FROM price_store
)
SELECT month,
       CAST(count(*) FILTER (WHERE peak) AS BIGINT) AS peak_rows,
       CAST(sum(rrp) FILTER (WHERE peak) * 100 AS DOUBLE) / (100 * count(rrp) FILTER (WHERE peak)) AS peak_avg,
       CAST(count(*) FILTER (WHERE peak AND rrp > 300) AS BIGINT) AS peak_spikes,
       CAST(count(*) FILTER (WHERE NOT peak) AS BIGINT) AS offpeak_rows,
       CAST(sum(rrp) FILTER (WHERE NOT peak) * 100 AS DOUBLE) / (100 * count(rrp) FILTER (WHERE NOT peak)) AS offpeak_avg,
       CAST(count(*) FILTER (WHERE NOT peak AND rrp > 300) AS BIGINT) AS offpeak_spikes
FROM f GROUP BY 1 ORDER BY 1
