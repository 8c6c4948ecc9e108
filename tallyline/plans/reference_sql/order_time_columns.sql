-- needs:
SELECT sub_trade_id, created_time, CAST(ts AS TIMESTAMP) AS created_ts, CAST(ts AS DATE) AS order_date, epoch(ts)::BIGINT AS created_epoch
FROM (SELECT DISTINCT sub_trade_id, created_time,
  CASE WHEN regexp_full_match(created_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(created_time, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM order_lines)
