-- needs: ledger prices detail
SELECT sub_trade_id, profit FROM detail_full
