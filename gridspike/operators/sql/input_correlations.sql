-- Pearson correlation of every two model inputs over the rows that have both.
WITH inputs AS (
  SELECT row_number() OVER () AS n, CAST(COLUMNS(* EXCLUDE (settlement_date, region, day_type, season)) AS DOUBLE)
  FROM {{build_feature_table}}
), cells AS (
  UNPIVOT inputs ON COLUMNS(* EXCLUDE n) INTO NAME name VALUE v
)
SELECT a.name AS column_a, b.name AS column_b, CAST(count(*) AS BIGINT) AS rows,
       CASE WHEN min(a.v) < max(a.v) AND min(b.v) < max(b.v) THEN corr(a.v, b.v) END AS correlation
FROM cells a JOIN cells b ON a.n = b.n AND a.name < b.name GROUP BY 1, 2
