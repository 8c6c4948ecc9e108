-- needs:
SELECT trade_id, CAST(avg(order_paid) AS DECIMAL(22,6)) AS order_paid_mean, CAST(sum(paid) AS DECIMAL(28,2)) AS lines_paid
FROM (SELECT DISTINCT * FROM order_lines) GROUP BY trade_id
HAVING NOT coalesce(abs(avg(order_paid) - sum(paid)) < 0.0001, false)
