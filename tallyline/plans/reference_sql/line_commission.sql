-- needs: ledger
SELECT sub_trade_id, CAST(paid - refund - settled AS DECIMAL(28,2)) AS commission_fee,
  CASE WHEN settled IS NOT NULL AND paid <> 0
    THEN CAST((CAST((paid - refund - settled) * 100 AS BIGINT) * 100) // CAST(paid * 100 AS BIGINT) AS VARCHAR) || '%' END AS commission_rate
FROM ledger
