-- needs: ledger prices detail
SELECT sub_trade_id, payable FROM detail_full
