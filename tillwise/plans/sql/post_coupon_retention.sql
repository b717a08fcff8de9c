-- uses: household_deal_profile, coupon_windows
WITH windows AS (
    SELECT household_key, coalesce(COLUMNS(w.* EXCLUDE (household_key, first_coupon_day)), 0)
    FROM household_deal_profile
    LEFT JOIN coupon_windows w USING (household_key)
)
SELECT
    windows.*,
    if(coupon_user_flag, (SELECT max(day_no) FROM transaction_data) - first_coupon_day, 0)
        AS available_post_days,
    post_90d_baskets > 0 AS post_coupon_repeat_flag,
    full_price_post_90d_sales > 0 AS full_price_after_coupon_flag,
    post_coupon_repeat_flag AND NOT full_price_after_coupon_flag AND deal_post_90d_sales > 0
        AS deal_only_after_coupon_flag,
    round((post_90d_sales - pre_90d_sales) * 100) / 100 AS post_90d_incremental_vs_pre_90d,
    coalesce(round((post_90d_sales - pre_90d_sales) * 100) / nullif(round(coupon_discount_abs * 100), 0), 0)
        AS subsidy_efficiency
FROM windows
JOIN household_deal_profile USING (household_key)
