-- needs:
SELECT trade_id, count(DISTINCT tracking_no) AS shipments FROM manifest GROUP BY trade_id
