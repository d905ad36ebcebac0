-- uses: wide_orders
SELECT * FROM wide_orders
