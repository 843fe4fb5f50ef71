-- Row count, first and last stamp, NULL counts per series and for the whole table.
SELECT region, CAST(count(*) AS BIGINT) AS rows,
       min(settlement_date) AS first_stamp, max(settlement_date) AS last_stamp,
       CAST(count(*) FILTER (WHERE rrp IS NULL) AS BIGINT) AS null_rrp,
       CAST(count(*) FILTER (WHERE total_demand IS NULL) AS BIGINT) AS null_demand
FROM price_store GROUP BY ROLLUP (region)
