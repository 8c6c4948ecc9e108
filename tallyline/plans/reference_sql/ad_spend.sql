-- needs:
SELECT CAST(coalesce(round(sum(amount) FILTER (WHERE direction = 'DEBIT'), 2), 0) AS DECIMAL(28,2)) AS ad_spend,
  count(*) FILTER (WHERE direction = 'DEBIT') AS debits,
  CAST(coalesce(sum(amount) FILTER (WHERE direction = 'RECHARGE'), 0) AS DECIMAL(28,2)) AS recharges
FROM ad_charges
