-- needs:
SELECT * FROM (
  SELECT 'order_lines' AS source, sub_trade_id, count(*) AS n FROM (SELECT DISTINCT * FROM order_lines) WHERE sub_trade_id IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'insurance', sub_trade_id, count(*) FROM (SELECT DISTINCT ON (bill_id) * FROM insurance) WHERE sub_trade_id IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'promotion', sub_trade_id, count(*) FROM (SELECT DISTINCT ON (bill_id) * FROM promotion) WHERE sub_trade_id IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'credit', sub_trade_id, count(*) FROM (SELECT DISTINCT ON (bill_id) * FROM credit) WHERE sub_trade_id IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'refunds', sub_trade_id, count(*) FROM (SELECT DISTINCT sub_trade_id, shipping_status, refund_status FROM refunds
    WHERE refund_status = 'REFUNDED' AND sub_trade_id IS NOT NULL AND shipping_status IS NOT NULL) GROUP BY 2
) WHERE n > 1
