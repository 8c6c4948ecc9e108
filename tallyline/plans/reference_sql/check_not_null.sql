-- needs: ledger
SELECT DISTINCT source, record_id, column_name FROM (
  SELECT 'order_lines' AS source, sub_trade_id AS record_id, unnest(list_filter([
    CASE WHEN sub_trade_id IS NULL THEN 'sub_trade_id' END, CASE WHEN trade_id IS NULL THEN 'trade_id' END,
    CASE WHEN paid IS NULL THEN 'paid' END, CASE WHEN order_status IS NULL THEN 'order_status' END,
    CASE WHEN qty IS NULL THEN 'qty' END, CASE WHEN sku_raw IS NULL THEN 'sku_raw' END,
    CASE WHEN link_id IS NULL THEN 'link_id' END, CASE WHEN created_time IS NULL THEN 'created_time' END], lambda x: x IS NOT NULL)) AS column_name
  FROM paid
  UNION ALL SELECT 'settlements', settle_id, unnest(list_filter([CASE WHEN sub_trade_id IS NULL THEN 'sub_trade_id' END,
    CASE WHEN settled IS NULL THEN 'settled' END], lambda x: x IS NOT NULL)) FROM settlements
  UNION ALL SELECT 'marketing', bill_id, unnest(list_filter([CASE WHEN sub_trade_id IS NULL THEN 'sub_trade_id' END,
    CASE WHEN plan_id IS NULL THEN 'plan_id' END, CASE WHEN plan_name IS NULL THEN 'plan_name' END,
    CASE WHEN plan_fee IS NULL THEN 'plan_fee' END], lambda x: x IS NOT NULL)) FROM (SELECT DISTINCT ON (bill_id) * FROM marketing)
  UNION ALL SELECT 'insurance', bill_id, unnest(list_filter([CASE WHEN sub_trade_id IS NULL THEN 'sub_trade_id' END,
    CASE WHEN category IS NULL THEN 'category' END, CASE WHEN insurance_fee IS NULL THEN 'insurance_fee' END], lambda x: x IS NOT NULL))
    FROM (SELECT DISTINCT ON (bill_id) * FROM insurance)
  UNION ALL SELECT 'promotion', bill_id, unnest(list_filter([CASE WHEN sub_trade_id IS NULL THEN 'sub_trade_id' END,
    CASE WHEN promotion_rate IS NULL THEN 'promotion_rate' END, CASE WHEN promotion_fee IS NULL THEN 'promotion_fee' END], lambda x: x IS NOT NULL))
    FROM (SELECT DISTINCT ON (bill_id) * FROM promotion)
  UNION ALL SELECT 'credit', bill_id, unnest(list_filter([CASE WHEN sub_trade_id IS NULL THEN 'sub_trade_id' END,
    CASE WHEN credit_fee IS NULL THEN 'credit_fee' END], lambda x: x IS NOT NULL)) FROM (SELECT DISTINCT ON (bill_id) * FROM credit)
)
