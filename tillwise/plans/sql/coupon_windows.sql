-- uses: coupon_user_lines
SELECT
    household_key,
    first_coupon_day,
    coalesce(sum(sales_value) FILTER (days_after BETWEEN -90 AND -1), 0)::DOUBLE AS pre_90d_sales,
    coalesce(sum(sales_value) FILTER (days_after BETWEEN 1 AND 30), 0)::DOUBLE AS post_30d_sales,
    count(DISTINCT basket_id) FILTER (days_after BETWEEN 1 AND 30) AS post_30d_baskets,
    coalesce(sum(sales_value) FILTER (days_after BETWEEN 1 AND 60), 0)::DOUBLE AS post_60d_sales,
    count(DISTINCT basket_id) FILTER (days_after BETWEEN 1 AND 60) AS post_60d_baskets,
    coalesce(sum(sales_value) FILTER (days_after BETWEEN 1 AND 90), 0)::DOUBLE AS post_90d_sales,
    count(DISTINCT basket_id) FILTER (days_after BETWEEN 1 AND 90) AS post_90d_baskets,
    coalesce(sum(sales_value) FILTER (days_after BETWEEN 1 AND 90 AND is_full_price_line), 0)::DOUBLE
        AS full_price_post_90d_sales,
    coalesce(sum(sales_value) FILTER (days_after BETWEEN 1 AND 90 AND is_deal_line), 0)::DOUBLE
        AS deal_post_90d_sales
FROM coupon_user_lines
GROUP BY household_key, first_coupon_day
