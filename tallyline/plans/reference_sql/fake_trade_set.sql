-- needs:
SELECT DISTINCT trade_id FROM fake_trades WHERE trade_id IS NOT NULL
