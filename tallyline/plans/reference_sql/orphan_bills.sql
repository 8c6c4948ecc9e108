-- needs:
WITH known AS (SELECT DISTINCT sub_trade_id FROM order_lines WHERE sub_trade_id IS NOT NULL),
b AS (
  SELECT 'settlements' AS source, settle_id AS rid, sub_trade_id, settled AS amount FROM (SELECT DISTINCT ON (settle_id) * FROM settlements)
  UNION ALL SELECT 'marketing', bill_id, sub_trade_id, plan_fee FROM (SELECT DISTINCT ON (bill_id) * FROM marketing)
  UNION ALL SELECT 'insurance', bill_id, sub_trade_id, insurance_fee FROM (SELECT DISTINCT ON (bill_id) * FROM insurance)
  UNION ALL SELECT 'promotion', bill_id, sub_trade_id, promotion_fee FROM (SELECT DISTINCT ON (bill_id) * FROM promotion)
  UNION ALL SELECT 'credit', bill_id, sub_trade_id, credit_fee FROM (SELECT DISTINCT ON (bill_id) * FROM credit)
  UNION ALL SELECT 'refunds', refund_id, sub_trade_id, refund_amount FROM (SELECT DISTINCT ON (refund_id) * FROM refunds)
),
o AS (SELECT source, count(DISTINCT rid) AS records, sum(amount) AS amount FROM b WHERE sub_trade_id NOT IN (SELECT sub_trade_id FROM known) OR sub_trade_id IS NULL GROUP BY source)
SELECT s.source, coalesce(o.records, 0) AS records, CAST(coalesce(o.amount, 0) AS DECIMAL(28,2)) AS amount
FROM (VALUES ('settlements'), ('marketing'), ('insurance'), ('promotion'), ('credit'), ('refunds')) s(source) LEFT JOIN o USING (source)
