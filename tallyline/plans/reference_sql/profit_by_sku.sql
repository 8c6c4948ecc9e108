-- needs: ledger prices detail
SELECT link_id, sku, count(*) AS total_lines, count(*) FILTER (WHERE NOT is_fake) AS real_lines,
  count(*) FILTER (WHERE done) AS done_lines, CAST(coalesce(round(sum(profit), 2), 0) AS DECIMAL(28,2)) AS profit,
  count(*) FILTER (WHERE high_refund = 1) AS high_refund_lines, count(*) FILTER (WHERE done AND NOT is_fake) AS real_done_lines,
  CAST(coalesce(sum(profit) FILTER (WHERE NOT is_fake), 0) AS DECIMAL(28,2)) AS real_profit,
  count(*) FILTER (WHERE high_refund = 1 AND NOT is_fake) AS real_high_refund_lines
FROM detail_full GROUP BY link_id, sku
