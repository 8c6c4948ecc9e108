-- needs: prices
SELECT link_id, row_no, sku FROM normalized
