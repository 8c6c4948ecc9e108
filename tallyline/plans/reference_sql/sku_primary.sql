-- needs:
SELECT sub_trade_id, sku_raw,
  replace(split_part(list_filter(string_split(sku_raw, ';'), lambda s: contains(s, ':') AND split_part(s, ':', 1) = '颜色分类')[1], ':', 2), chr(9), '') AS sku
FROM (SELECT DISTINCT sub_trade_id, sku_raw FROM order_lines)
