-- uses: household_deal_profile, post_coupon_retention
SELECT
    household_key, first_coupon_day, pre_90d_sales, post_30d_sales, post_60d_sales, post_90d_sales,
    post_90d_baskets, full_price_post_90d_sales, deal_only_after_coupon_flag
FROM household_deal_profile
JOIN post_coupon_retention USING (household_key)
WHERE coupon_user_flag
