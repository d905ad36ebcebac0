-- uses: updated_dimensions routed_facts wide_payments
SELECT payment_id, order_id, detail_id, user_id, total_amount, sku_id, split_total_amount, sku_name, user_gender,
       user_age, province_name, tm_name, category3_name
FROM wide_payments
