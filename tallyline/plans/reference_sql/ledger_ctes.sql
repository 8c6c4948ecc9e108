-- The ledger in DuckDB: clean paid sub-orders with their bills, and the flags that quarantine the rest.
ol AS (SELECT DISTINCT * FROM order_lines),
ol_n AS (SELECT sub_trade_id, count(*) AS n FROM ol GROUP BY sub_trade_id),
bad_parent AS (
  SELECT trade_id FROM ol GROUP BY trade_id
  HAVING NOT coalesce(abs(avg(order_paid) - sum(paid)) < 0.0001, false)
),
paid AS (
  SELECT ol.* REPLACE (coalesce(refund, 0::DECIMAL(18,2)) AS refund, coalesce(tracking_no, '') AS tracking_no)
  FROM ol WHERE payment_id IS NOT NULL
),
segs AS (
  SELECT *, list_transform(string_split(sku_raw, ';'),
           lambda s: {'k': CASE WHEN contains(s, ':') THEN split_part(s, ':', 1) END,
                 'v': CASE WHEN contains(s, ':') THEN replace(split_part(s, ':', 2), chr(9), '') END,
                 'c': contains(s, ':')}) AS pairs
  FROM paid
),
parsed AS (
  SELECT *,
    list_filter(pairs, lambda p: p.k = '颜色分类')[1].v AS sku,
    CASE WHEN sku_raw IS NOT NULL AND list_bool_and(list_transform(pairs, lambda p: p.c)) AND list_bool_or(list_transform(pairs, lambda p: p.k = '颜色分类'))
      THEN array_to_string(list_concat(
        list_transform(
          list_filter(list_filter(list_transform(pairs, lambda p: p.k), lambda k, i: list_position(list_transform(pairs, lambda p: p.k), k) = i), lambda k: k <> '颜色分类'),
          lambda k: list_filter(pairs, lambda p: p.k = k)[-1].v),
        [list_filter(pairs, lambda p: p.k = '颜色分类')[-1].v]), '-') END AS sku_v2,
    CASE WHEN regexp_full_match(created_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(created_time, '%Y-%m-%d %H:%M:%S') END AS created_ts
  FROM segs
),
s_side AS (
  SELECT sub_trade_id, sum(settled) AS settled, bool_or(settled IS NULL OR sub_trade_id IS NULL) AS nn
  FROM (SELECT DISTINCT ON (settle_id) * FROM settlements) GROUP BY sub_trade_id
),
i_side AS (
  SELECT sub_trade_id, arg_min(category, bill_id) AS category, arg_min(insurance_fee, bill_id) AS insurance_fee,
         bool_or(category IS NULL OR insurance_fee IS NULL) AS nn, count(*) > 1 AS uq
  FROM (SELECT DISTINCT ON (bill_id) * FROM insurance) GROUP BY sub_trade_id
),
m_side AS (
  SELECT sub_trade_id,
         nullif(array_to_string(list_sort(list_distinct(list(plan_name) FILTER (WHERE plan_name IS NOT NULL))), '|'), '') AS plan_names,
         sum(plan_fee) AS plan_fee, bool_or(plan_id IS NULL OR plan_name IS NULL OR plan_fee IS NULL) AS nn
  FROM (SELECT DISTINCT ON (bill_id) * FROM marketing) GROUP BY sub_trade_id
),
p_side AS (
  SELECT sub_trade_id, arg_min(promotion_rate, bill_id) AS promotion_rate, arg_min(promotion_fee, bill_id) AS promotion_fee,
         bool_or(promotion_rate IS NULL OR promotion_fee IS NULL) AS nn, count(*) > 1 AS uq
  FROM (SELECT DISTINCT ON (bill_id) * FROM promotion) GROUP BY sub_trade_id
),
c_side AS (
  SELECT sub_trade_id, arg_min(credit_fee, bill_id) AS credit_fee, bool_or(credit_fee IS NULL) AS nn, count(*) > 1 AS uq
  FROM (SELECT DISTINCT ON (bill_id) * FROM credit) GROUP BY sub_trade_id
),
r_side AS (
  SELECT sub_trade_id, min(shipping_status) AS shipping_status, 'REFUNDED' AS refund_status,
         count(DISTINCT shipping_status) > 1 AS uq
  FROM refunds WHERE refund_status = 'REFUNDED' AND sub_trade_id IS NOT NULL AND shipping_status IS NOT NULL
  GROUP BY sub_trade_id
),
flagged AS (
  SELECT p.sub_trade_id, p.trade_id, p.order_status, p.qty, p.paid, p.refund, p.sku, p.sku_v2, p.link_id,
    CAST(p.created_ts AS TIMESTAMP) AS created_time, CAST(p.created_ts AS DATE) AS order_date, p.tracking_no,
    s.settled, i.category, i.insurance_fee, m.plan_names, m.plan_fee, pr.promotion_rate, pr.promotion_fee,
    c.credit_fee, r.shipping_status, r.refund_status,
    (p.sub_trade_id IS NULL OR p.trade_id IS NULL OR p.paid IS NULL OR p.order_status IS NULL OR p.qty IS NULL
      OR p.sku_raw IS NULL OR p.link_id IS NULL OR p.created_time IS NULL
      OR coalesce(s.nn, false) OR coalesce(i.nn, false) OR coalesce(m.nn, false) OR coalesce(pr.nn, false) OR coalesce(c.nn, false)) AS f_not_null,
    (n.n > 1 OR coalesce(i.uq, false) OR coalesce(pr.uq, false) OR coalesce(c.uq, false) OR coalesce(r.uq, false)) AS f_unique,
    NOT coalesce(abs(p.goods_fee + p.buyer_postage - p.total_fee) < 0.0001, false) AS f_line_balance,
    (p.sku_v2 IS NULL OR p.created_ts IS NULL) AS f_parseable,
    (bp.trade_id IS NOT NULL) AS f_order_balance
  FROM parsed p
  JOIN ol_n n USING (sub_trade_id)
  LEFT JOIN s_side s USING (sub_trade_id)
  LEFT JOIN i_side i USING (sub_trade_id)
  LEFT JOIN m_side m USING (sub_trade_id)
  LEFT JOIN p_side pr USING (sub_trade_id)
  LEFT JOIN c_side c USING (sub_trade_id)
  LEFT JOIN r_side r USING (sub_trade_id)
  LEFT JOIN bad_parent bp ON bp.trade_id = p.trade_id
),
ledger AS (
  SELECT * EXCLUDE (f_not_null, f_unique, f_line_balance, f_parseable, f_order_balance) FROM flagged
  WHERE NOT (f_not_null OR f_unique OR f_line_balance OR f_parseable OR f_order_balance)
)
