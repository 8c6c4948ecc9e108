-- needs: ledger prices detail
SELECT CAST(coalesce(round(sum(g), 2), 0) AS DECIMAL(28,2)) AS payable_total FROM (
  SELECT round(sum(payable), 2) AS g FROM detail_full WHERE NOT is_fake AND link_id IS NOT NULL AND sku IS NOT NULL GROUP BY link_id, sku, pending)
