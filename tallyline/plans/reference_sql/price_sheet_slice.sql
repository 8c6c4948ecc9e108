-- needs: prices
SELECT link_id, row_no, raw_sku, cost, postage, price, factory FROM slice
