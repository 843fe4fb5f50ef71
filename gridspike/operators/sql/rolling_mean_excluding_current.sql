-- Mean of the 12 previous prices of the series, the current row left out.
SELECT region, settlement_date,
       CAST(count(*) OVER f AS INTEGER) AS prev_rows,
       CAST(sum(rrp) OVER f * 100 AS DOUBLE) / (100 * count(rrp) OVER f) AS rrp_rolling_prev
FROM price_store
WINDOW f AS (PARTITION BY region ORDER BY settlement_date, id ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
