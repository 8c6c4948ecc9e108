-- needs: ledger prices detail
, asked AS (SELECT sub_trade_id, min(applied_time) AS refund_time FROM refunds WHERE refund_status = 'REFUNDED' GROUP BY sub_trade_id),
sent AS (SELECT trade_id, tracking_no, min(shipped_time) AS shipped_time FROM manifest WHERE tracking_no <> '' GROUP BY trade_id, tracking_no)
SELECT sub_trade_id, trade_id, tracking_no, factory, refund_time, shipped_time, datesub('hour', refund_time, shipped_time) AS hours_between,
  paid, refund, CAST(cost * qty AS DECIMAL(28,2)) AS goods_cost
FROM detail_full JOIN asked USING (sub_trade_id) JOIN sent USING (trade_id, tracking_no)
WHERE NOT is_fake AND refund_time < shipped_time
