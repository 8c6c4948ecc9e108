-- needs: ledger prices detail
SELECT link_id, sku, count(*) AS lines, CAST(sum(paid) AS DECIMAL(28,2)) AS gmv, CAST(sum(refund) AS DECIMAL(28,2)) AS refund
FROM detail_full WHERE NOT is_fake GROUP BY link_id, sku
