-- needs:
SELECT DISTINCT sub_trade_id, trade_id, goods_fee, buyer_postage, total_fee FROM order_lines
WHERE NOT coalesce(abs(goods_fee + buyer_postage - total_fee) < 0.0001, false)
