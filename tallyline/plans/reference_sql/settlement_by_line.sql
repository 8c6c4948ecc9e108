-- needs:
SELECT sub_trade_id, CAST(sum(settled) AS DECIMAL(28,2)) AS settled, count(DISTINCT settle_id) AS rows,
  count(*) FILTER (WHERE settled IS NULL) AS null_rows
FROM (SELECT DISTINCT ON (settle_id) * FROM settlements) GROUP BY sub_trade_id
