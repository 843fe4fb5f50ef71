-- Per series, the newest row whose previous price is known.
WITH l AS (
  SELECT id, region, settlement_date, total_demand, rrp,
         lag(rrp) OVER (PARTITION BY region ORDER BY settlement_date, id) AS rrp_prev_interval,
         CAST(sum(rrp) OVER f * 100 AS DOUBLE) / (100 * count(rrp) OVER f) AS rrp_rolling_1hr
  FROM price_store
  WINDOW f AS (PARTITION BY region ORDER BY settlement_date, id ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
)
SELECT region, settlement_date, total_demand, rrp, rrp_prev_interval, rrp_rolling_1hr
FROM l WHERE rrp_prev_interval IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY region ORDER BY settlement_date DESC, id DESC) = 1
