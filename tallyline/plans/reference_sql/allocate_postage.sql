-- needs: ledger prices detail
SELECT sub_trade_id, tracking_no, CAST(alloc_postage AS DECIMAL(18,2)) AS alloc_postage FROM detail_full
