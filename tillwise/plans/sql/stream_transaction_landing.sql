SELECT DISTINCT
    household_key, basket_id, day_no, product_id, quantity, sales_value, retail_disc, coupon_disc,
    coupon_match_disc, store_id, trans_time
FROM transaction_data
