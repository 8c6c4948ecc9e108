-- needs: ledger prices detail
SELECT link_id, count(*) AS lines,
  CAST(coalesce(sum(paid), 0) AS DECIMAL(28,2)) AS paid, CAST(coalesce(sum(refund), 0) AS DECIMAL(28,2)) AS refund,
  CAST(coalesce(sum(paid - refund - settled), 0) AS DECIMAL(28,2)) AS commission_fee,
  CAST(coalesce(sum(credit_fee), 0) AS DECIMAL(28,2)) AS credit_fee, CAST(coalesce(sum(plan_fee), 0) AS DECIMAL(28,2)) AS plan_fee,
  CAST(coalesce(sum(insurance_fee), 0) AS DECIMAL(28,2)) AS insurance_fee, CAST(coalesce(sum(promotion_fee), 0) AS DECIMAL(28,2)) AS promotion_fee,
  CAST(coalesce(sum(payable), 0) AS DECIMAL(28,2)) AS payable, CAST(coalesce(sum(profit), 0) AS DECIMAL(28,2)) AS profit
FROM detail_full WHERE done AND NOT is_fake GROUP BY link_id
