-- needs: ledger
SELECT sub_trade_id, trade_id, payment_id, paid, refund, order_status, qty, sku_raw, link_id, created_time, tracking_no FROM paid
