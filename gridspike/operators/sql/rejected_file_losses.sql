-- Per rejected file: intervals that stay missing because the whole file was rejected.
WITH lines AS (
  SELECT * FROM {{parse_price_lines}}
), files AS (
  SELECT batch_id, count(*) FILTER (WHERE NOT valid) AS bad_lines FROM lines GROUP BY batch_id
), missing AS (
  SELECT l.batch_id, l.region, l.settlement_date, coalesce(bool_or(l.rrp > 300), false) AS spike
  FROM lines l JOIN files f ON l.batch_id = f.batch_id AND f.bad_lines > 0
  WHERE l.valid
    AND NOT EXISTS (FROM price_store p WHERE p.region = l.region AND p.settlement_date = l.settlement_date)
    AND NOT EXISTS (FROM lines o JOIN files g ON o.batch_id = g.batch_id AND g.bad_lines = 0
                    WHERE o.region = l.region AND o.settlement_date = l.settlement_date)
  GROUP BY 1, 2, 3
), shared AS (
  SELECT *, count(*) OVER (PARTITION BY region, settlement_date) AS files FROM missing
)
SELECT f.batch_id, b.file_name, CAST(f.bad_lines AS BIGINT) AS bad_lines,
       CAST(count(s.region) AS BIGINT) AS missing_intervals,
       CAST(count(s.region) FILTER (WHERE s.files = 1) AS BIGINT) AS only_here,
       CAST(count(s.region) FILTER (WHERE s.spike) AS BIGINT) AS missing_spikes
FROM files f LEFT JOIN landing_batches b ON f.batch_id = b.batch_id LEFT JOIN shared s ON f.batch_id = s.batch_id
WHERE f.bad_lines > 0 GROUP BY 1, 2, 3
