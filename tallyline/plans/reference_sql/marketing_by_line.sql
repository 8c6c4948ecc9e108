-- needs:
SELECT sub_trade_id,
  nullif(array_to_string(list_sort(list_distinct(list(plan_name) FILTER (WHERE plan_name IS NOT NULL))), '|'), '') AS plan_names,
  CAST(sum(plan_fee) AS DECIMAL(28,2)) AS plan_fee, count(DISTINCT plan_id) AS plans
FROM (SELECT DISTINCT ON (bill_id) * FROM marketing) GROUP BY sub_trade_id
