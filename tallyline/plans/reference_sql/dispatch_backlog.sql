-- needs: ledger prices detail
, orders AS (
  SELECT trade_id, min(created_time) AS started, bool_or(pending) AS owes FROM detail_full WHERE NOT is_fake GROUP BY trade_id
),
sent AS (SELECT trade_id, min(shipped_time) AS sent FROM manifest GROUP BY trade_id),
waits AS (
  SELECT started, CASE WHEN sent IS NOT NULL THEN greatest(sent, started) END AS shipped
  FROM orders LEFT JOIN sent USING (trade_id) WHERE sent IS NOT NULL OR owes
),
days AS (SELECT CAST(range AS DATE) AS day FROM range(DATE '2024-10-19', DATE '2025-02-01', INTERVAL 1 DAY))
SELECT day,
  count(*) FILTER (WHERE CAST(started AS DATE) = day) AS ordered,
  count(*) FILTER (WHERE CAST(shipped AS DATE) = day) AS shipped,
  count(*) FILTER (WHERE started < day + 1 AND (shipped IS NULL OR shipped >= day + 1)) AS waiting,
  datesub('hour', min(started) FILTER (WHERE started < day + 1 AND (shipped IS NULL OR shipped >= day + 1)), CAST(day + 1 AS TIMESTAMP)) AS oldest_hours
FROM days LEFT JOIN waits ON true GROUP BY day
