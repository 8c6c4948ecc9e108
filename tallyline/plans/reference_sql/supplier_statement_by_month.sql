-- needs: ledger prices detail
SELECT factory, month, lines, qty, pending_lines, payable, paid, refund,
  CAST(sum(payable) OVER (PARTITION BY factory ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS running_payable
FROM (
  SELECT factory, CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS lines, CAST(sum(qty) AS BIGINT) AS qty,
    count(*) FILTER (WHERE pending) AS pending_lines, CAST(coalesce(sum(payable), 0) AS DECIMAL(28,2)) AS payable,
    CAST(sum(paid) AS DECIMAL(28,2)) AS paid, CAST(sum(refund) AS DECIMAL(28,2)) AS refund
  FROM detail_full WHERE NOT is_fake AND factory IS NOT NULL GROUP BY factory, CAST(date_trunc('month', order_date) AS DATE)
) monthly
