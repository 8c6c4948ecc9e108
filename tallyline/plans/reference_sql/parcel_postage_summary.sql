-- needs: ledger prices detail
SELECT tracking_no, count(*) AS lines, count(DISTINCT trade_id) AS trades, count(*) FILTER (WHERE alloc_postage > 0) AS charged,
  CAST(coalesce(sum(alloc_postage), 0) AS DECIMAL(28,2)) AS postage
FROM detail_full WHERE tracking_no <> '' GROUP BY tracking_no
