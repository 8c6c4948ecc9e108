-- needs: prices
SELECT * FROM prices
