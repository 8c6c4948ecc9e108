-- needs: ledger prices detail
SELECT count(*) AS lines, CAST(coalesce(round(sum(payable), 2), 0) AS DECIMAL(28,2)) AS payable
FROM detail_full WHERE trade_id IN (SELECT trade_id FROM manifest)
