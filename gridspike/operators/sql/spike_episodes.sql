-- Maximal runs of consecutive spike rows, each five minutes after the previous row.
WITH l AS (
  SELECT region, settlement_date, rrp, id,
         lag(settlement_date) OVER w AS prev_ts, lag(rrp) OVER w AS prev_rrp
  FROM price_store WINDOW w AS (PARTITION BY region ORDER BY settlement_date, id)
), s AS (
  SELECT *, CASE WHEN prev_rrp > 300 AND prev_ts + INTERVAL 5 MINUTE = settlement_date THEN 0 ELSE 1 END AS starts
  FROM l WHERE rrp > 300
), e AS (
  SELECT *, sum(starts) OVER (PARTITION BY region ORDER BY settlement_date, id) AS episode FROM s
)
SELECT region, min(settlement_date) AS episode_start, max(settlement_date) AS episode_end,
       CAST(count(*) AS BIGINT) AS intervals, max(rrp) AS max_rrp,
       CAST(sum(rrp) * 100 AS DOUBLE) / (100 * count(rrp)) AS avg_rrp
FROM e GROUP BY region, episode
