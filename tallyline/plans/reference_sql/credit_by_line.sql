-- needs:
SELECT sub_trade_id, CAST(sum(credit_fee) AS DECIMAL(28,2)) AS credit_fee, count(*) AS bills
FROM (SELECT DISTINCT ON (bill_id) * FROM credit) GROUP BY sub_trade_id
