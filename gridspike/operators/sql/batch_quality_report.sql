-- Per delivered file: declared against landed lines, repeats, bad lines and status.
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
), per_file AS (
  SELECT batch_id, CAST(count(*) AS BIGINT) AS landed_lines,
         CAST(count(DISTINCT line_no) AS BIGINT) AS distinct_lines,
         CAST(count(DISTINCT line_no) FILTER (WHERE reason IS NOT NULL) AS BIGINT) AS bad_lines,
         min(landed_at) AS landed_at
  FROM typed GROUP BY batch_id
), j AS (
  SELECT coalesce(b.batch_id, f.batch_id) AS batch_id, b.file_name,
         coalesce(b.landed_at, f.landed_at) AS landed_at, b.declared_lines,
         coalesce(f.landed_lines, 0) AS landed_lines, coalesce(f.distinct_lines, 0) AS distinct_lines,
         coalesce(f.bad_lines, 0) AS bad_lines
  FROM landing_batches b FULL OUTER JOIN per_file f ON b.batch_id = f.batch_id
)
SELECT batch_id, file_name, landed_at, declared_lines, landed_lines, distinct_lines,
       landed_lines - distinct_lines AS repeated_lines, bad_lines,
       CASE WHEN landed_lines = 0 THEN 'missing' WHEN bad_lines > 0 THEN 'rejected' ELSE 'accepted' END AS status,
       CASE WHEN declared_lines IS NOT NULL THEN declared_lines <> distinct_lines END AS count_mismatch
FROM j
