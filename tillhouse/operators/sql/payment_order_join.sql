-- uses: wide_payments
SELECT * FROM wide_payments
