SELECT
    household_key,
    max(day_no) AS last_purchase_day,
    min(day_no) AS first_purchase_day,
    count(DISTINCT basket_id) AS frequency_baskets,
    coalesce(sum(sales_value), 0)::DOUBLE AS monetary_sales,
    coalesce(sum(quantity), 0)::BIGINT AS total_units,
    coalesce(sum(retail_disc), 0)::DOUBLE AS retail_discount,
    coalesce(sum(coupon_disc), 0)::DOUBLE AS coupon_discount,
    coalesce(sum(coupon_match_disc), 0)::DOUBLE AS coupon_match_discount,
    (SELECT max(day_no) FROM transaction_data) - max(day_no) AS recency_days,
    max(day_no) - min(day_no) + 1 AS customer_tenure_days,
    monetary_sales / frequency_baskets AS avg_basket_value,
    abs(sum(coalesce(retail_disc, 0) + coalesce(coupon_disc, 0) + coalesce(coupon_match_disc, 0)))::DOUBLE
        AS total_discount_abs,
    total_discount_abs / nullif(monetary_sales, 0) AS discount_to_sales
FROM transaction_data
GROUP BY household_key
