-- Keys whose accepted landed lines disagree, with first, last and extreme prices.
WITH typed AS (
  SELECT *,
    CASE WHEN dt_st = 'ok' THEN CAST(dt_val AS DECIMAL(10,2)) END AS demand,
    CASE WHEN rp_st = 'ok' THEN CAST(rp_val AS DECIMAL(10,2)) END AS price,
    CASE WHEN region IS NULL THEN 'missing_region'
         WHEN ts IS NULL THEN 'bad_timestamp'
         WHEN dt_st = 'bad' THEN 'bad_demand'
         WHEN dt_st = 'range' THEN 'demand_out_of_range'
         WHEN rp_st = 'bad' THEN 'bad_price'
         WHEN rp_st = 'range' THEN 'price_out_of_range' END AS reason
  FROM (
    SELECT *,
      CASE WHEN total_demand IS NULL THEN 'null' WHEN NOT dt_plain THEN 'bad'
           WHEN dt_val IS NULL OR abs(dt_val) >= 100000000 THEN 'range' ELSE 'ok' END AS dt_st,
      CASE WHEN rrp IS NULL THEN 'null' WHEN NOT rp_plain THEN 'bad'
           WHEN rp_val IS NULL OR abs(rp_val) >= 100000000 THEN 'range' ELSE 'ok' END AS rp_st
    FROM (
      SELECT *,
        CASE WHEN dt_plain AND length(dt_int) <= 9 THEN round(CAST(
          (CASE WHEN starts_with(total_demand, '-') THEN '-' ELSE '' END)
          || (CASE WHEN dt_int = '' THEN '0' ELSE dt_int END) || '.' || dt_frac AS DECIMAL(12,3)), 2) END AS dt_val,
        CASE WHEN rp_plain AND length(rp_int) <= 9 THEN round(CAST(
          (CASE WHEN starts_with(rrp, '-') THEN '-' ELSE '' END)
          || (CASE WHEN rp_int = '' THEN '0' ELSE rp_int END) || '.' || rp_frac AS DECIMAL(12,3)), 2) END AS rp_val
      FROM (
        SELECT *,
          CASE WHEN regexp_matches(settlement_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
                 OR regexp_matches(settlement_date, '^[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
               THEN TRY_CAST(replace(settlement_date, '/', '-') AS TIMESTAMP) END AS ts,
          coalesce(regexp_matches(total_demand, '^-?[0-9]+(\.[0-9]+)?$'), false) AS dt_plain,
          regexp_extract(total_demand, '^-?0*([0-9]*)', 1) AS dt_int,
          rpad(substr(regexp_extract(total_demand, '\.([0-9]+)$', 1), 1, 3), 3, '0') AS dt_frac,
          coalesce(regexp_matches(rrp, '^-?[0-9]+(\.[0-9]+)?$'), false) AS rp_plain,
          regexp_extract(rrp, '^-?0*([0-9]*)', 1) AS rp_int,
          rpad(substr(regexp_extract(rrp, '\.([0-9]+)$', 1), 1, 3), 3, '0') AS rp_frac
        FROM price_landing
      )
    )
  )
), accepted AS (
  SELECT * FROM typed
  WHERE batch_id NOT IN (SELECT batch_id FROM typed WHERE reason IS NOT NULL)
), ordered AS (
  SELECT *, row_number() OVER (PARTITION BY region, ts ORDER BY landed_at, batch_id, line_no) AS first_rank,
         row_number() OVER (PARTITION BY region, ts ORDER BY landed_at DESC, batch_id DESC, line_no DESC) AS last_rank
  FROM accepted
)
SELECT region, ts AS settlement_date,
       CAST(count(DISTINCT coalesce(CAST(demand AS VARCHAR), '~') || '|' || coalesce(CAST(price AS VARCHAR), '~')) AS BIGINT) AS versions,
       CAST(count(DISTINCT batch_id) AS BIGINT) AS files,
       max(price) FILTER (WHERE first_rank = 1) AS first_rrp,
       max(price) FILTER (WHERE last_rank = 1) AS last_rrp,
       min(price) AS min_rrp, max(price) AS max_rrp
FROM ordered GROUP BY region, ts
HAVING count(DISTINCT coalesce(CAST(demand AS VARCHAR), '~') || '|' || coalesce(CAST(price AS VARCHAR), '~')) > 1
