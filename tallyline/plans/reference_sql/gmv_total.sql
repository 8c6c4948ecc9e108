-- needs: ledger prices detail
SELECT CAST(coalesce(round(sum(paid), 2), 0) AS DECIMAL(28,2)) AS gmv, CAST(coalesce(round(sum(refund), 2), 0) AS DECIMAL(28,2)) AS refund
FROM detail_full WHERE NOT is_fake
