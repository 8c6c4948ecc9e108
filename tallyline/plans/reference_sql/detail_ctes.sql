-- The detail in DuckDB: chosen SKU, prices, fake flag, postage by window over each parcel, measures.
chosen AS (
  SELECT l.* REPLACE (CASE WHEN coalesce(lc.use_v2, false) THEN l.sku_v2 ELSE l.sku END AS sku)
  FROM ledger l LEFT JOIN link_config lc USING (link_id)
),
priced AS (
  SELECT c.*, p.cost, p.postage, p.price, p.factory,
    EXISTS (SELECT 1 FROM fake_trades f WHERE f.trade_id = c.trade_id) AS is_fake
  FROM chosen c LEFT JOIN prices p USING (link_id, sku)
),
allocated AS (
  SELECT *, CASE WHEN coalesce(count(*) FILTER (WHERE shipping_status IS DISTINCT FROM 'UNSHIPPED') OVER (
      PARTITION BY tracking_no ORDER BY created_time DESC, link_id DESC, sub_trade_id DESC
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) = 0 THEN postage ELSE 0 END AS alloc_postage
  FROM priced
),
measured AS (
  SELECT *,
    tracking_no <> '' AND NOT is_fake
      AND NOT (abs(paid - refund) < 0.0001 AND refund_status IS NOT DISTINCT FROM 'REFUNDED' AND shipping_status IS NOT DISTINCT FROM 'UNSHIPPED') AS owed,
    coalesce(settled IS NOT NULL OR (order_status IN ('SUCCESS', 'CLOSED') AND abs(paid - refund) < 0.0001), false) AS done,
    coalesce(tracking_no = '' AND NOT is_fake AND order_status NOT IN ('SUCCESS', 'CLOSED'), false) AS pending,
    CASE WHEN tracking_no <> '' AND refund_status IS NOT DISTINCT FROM 'REFUNDED' AND shipping_status IS DISTINCT FROM 'UNSHIPPED' THEN refund ELSE 0 END AS real_refund
  FROM allocated
),
detail AS (
  SELECT *,
    CAST(CASE WHEN owed THEN coalesce(cost, 0) * qty + coalesce(alloc_postage, 0) ELSE 0 END AS DECIMAL(28,2)) AS payable
  FROM measured
),
detail_full AS (
  SELECT *,
    CASE WHEN done THEN CAST(round(
      (CASE WHEN settled IS NULL THEN 0 WHEN is_fake THEN settled - paid + refund ELSE settled END)
      - coalesce(credit_fee, 0) - coalesce(plan_fee, 0) - coalesce(insurance_fee, 0) - coalesce(promotion_fee, 0) - payable, 2) AS DECIMAL(28,2)) END AS profit,
    CASE WHEN paid <> 0 AND abs(real_refund) * 2 >= abs(paid) THEN 1 ELSE 0 END AS high_refund
  FROM detail
)
