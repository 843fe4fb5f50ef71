-- Per series and season of the episode start: count and length of spike episodes.
WITH l AS (
  SELECT region, settlement_date, rrp, id,
         lag(settlement_date) OVER w AS prev_ts, lag(rrp) OVER w AS prev_rrp
  FROM price_store WINDOW w AS (PARTITION BY region ORDER BY settlement_date, id)
), s AS (
  SELECT *, CASE WHEN prev_rrp > 300 AND prev_ts + INTERVAL 5 MINUTE = settlement_date THEN 0 ELSE 1 END AS starts
  FROM l WHERE rrp > 300
), e AS (
  SELECT *, sum(starts) OVER (PARTITION BY region ORDER BY settlement_date, id) AS episode FROM s
), ep AS (
  SELECT region, min(settlement_date) AS episode_start, count(*) AS intervals FROM e GROUP BY region, episode
)
SELECT region,
       CASE WHEN month(episode_start) IN (12, 1, 2) THEN 'summer'
            WHEN month(episode_start) IN (3, 4, 5) THEN 'autumn'
            WHEN month(episode_start) IN (6, 7, 8) THEN 'winter' ELSE 'spring' END AS season,
       CAST(count(*) AS BIGINT) AS episodes, CAST(sum(intervals) AS BIGINT) AS spike_intervals,
       avg(CAST(intervals AS DOUBLE)) AS avg_intervals, CAST(max(intervals) AS BIGINT) AS max_intervals,
       CAST(count(*) FILTER (WHERE intervals >= 3) AS BIGINT) AS episodes_3_plus
FROM ep GROUP BY 1, 2
