-- needs:
SELECT DISTINCT sub_trade_id, shipping_status, refund_status FROM refunds
WHERE refund_status = 'REFUNDED' AND sub_trade_id IS NOT NULL AND shipping_status IS NOT NULL
