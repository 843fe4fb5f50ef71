-- Rows, time range and spike rate of the chronological train and test sets.
SELECT CASE WHEN settlement_date < TIMESTAMP '2026-05-01 00:00:00' THEN 'train' ELSE 'test' END AS split,
       CAST(count(*) AS BIGINT) AS rows, min(settlement_date) AS first_stamp,
       max(settlement_date) AS last_stamp, avg(CAST(is_spike AS DOUBLE)) AS spike_rate
FROM {{build_feature_table}} WHERE rrp_prev_interval IS NOT NULL GROUP BY 1
