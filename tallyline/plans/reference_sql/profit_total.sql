-- needs: ledger prices detail
SELECT CAST(coalesce(round(sum(g), 2), 0) AS DECIMAL(28,2)) AS profit_total FROM (
  SELECT coalesce(round(sum(profit), 2), 0) AS g FROM detail_full GROUP BY link_id, sku)
