-- Previous row's price and the mean of the current and 11 previous prices, per series.
SELECT region, settlement_date, rrp,
       lag(rrp) OVER (PARTITION BY region ORDER BY settlement_date, id) AS rrp_prev_interval,
       CAST(sum(rrp) OVER f * 100 AS DOUBLE) / (100 * count(rrp) OVER f) AS rrp_rolling_1hr,
       CAST(count(*) OVER f AS INTEGER) AS frame_rows
FROM price_store
WINDOW f AS (PARTITION BY region ORDER BY settlement_date, id ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
