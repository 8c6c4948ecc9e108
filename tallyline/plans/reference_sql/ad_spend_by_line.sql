-- needs: ledger prices detail
, genuine AS (
  SELECT sub_trade_id, order_date, link_id, sku, created_time, paid, profit FROM detail_full WHERE NOT is_fake
),
debits AS (
  SELECT charge_time, CAST(sum(amount) * 100 AS HUGEINT) AS spend FROM ad_charges
  WHERE direction = 'DEBIT' AND amount IS NOT NULL GROUP BY charge_time
),
borne AS (
  SELECT g.*, d.charge_time, d.spend, CAST(greatest(paid * 100, 0) AS HUGEINT) AS weight
  FROM genuine g ASOF LEFT JOIN debits d ON g.created_time >= d.charge_time
),
placed AS (
  SELECT *, sum(weight) OVER w AS weights, count(*) OVER w AS lines,
    row_number() OVER (PARTITION BY charge_time ORDER BY paid DESC, sub_trade_id) AS place
  FROM borne WINDOW w AS (PARTITION BY charge_time)
),
rounded AS (
  SELECT *, CASE WHEN charge_time IS NULL THEN 0 WHEN weights > 0 THEN spend * weight // weights ELSE spend // lines END AS cents FROM placed
),
shares AS (
  SELECT *, CAST((cents + CASE WHEN charge_time IS NOT NULL AND place <= spend - sum(cents) OVER (PARTITION BY charge_time) THEN 1 ELSE 0 END) / 100 AS DECIMAL(28,2)) AS ad_share
  FROM rounded
)
SELECT sub_trade_id, order_date, link_id, sku, ad_share, CAST(profit - ad_share AS DECIMAL(28,2)) AS profit_after_ads FROM shares
UNION ALL
SELECT NULL, NULL, NULL, NULL, CAST(sum(spend) / 100 AS DECIMAL(28,2)), NULL FROM debits
WHERE charge_time NOT IN (SELECT charge_time FROM borne WHERE charge_time IS NOT NULL) HAVING count(*) > 0
