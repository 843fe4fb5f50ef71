-- Exact ROC AUC of the stand-in score: positive above negative, ties half.
WITH scored AS (
  SELECT region, settlement_date, rrp, total_demand, id,
         CAST(CASE WHEN rrp > 300 THEN 1 ELSE 0 END AS INTEGER) AS label,
         CAST(least(greatest(floor((total_demand - 3000) / 50), 0), 100) AS INTEGER) AS k
  FROM price_store WHERE total_demand IS NOT NULL
)
, s AS (
  SELECT k, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM scored GROUP BY k
), r AS (
  SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM s
)
SELECT CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN CAST(sum(2 * pos * below + pos * neg) AS DOUBLE) / (2 * CAST(sum(pos) AS DOUBLE) * sum(neg)) END AS auc
FROM r
