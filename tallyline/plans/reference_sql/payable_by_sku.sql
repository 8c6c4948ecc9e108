-- needs: ledger prices detail
SELECT link_id, sku, pending, count(*) AS lines, CAST(round(sum(payable), 2) AS DECIMAL(28,2)) AS payable,
  CAST(sum(paid) AS DECIMAL(28,2)) AS paid, CAST(sum(refund) AS DECIMAL(28,2)) AS refund
FROM detail_full WHERE NOT is_fake AND link_id IS NOT NULL AND sku IS NOT NULL GROUP BY link_id, sku, pending
