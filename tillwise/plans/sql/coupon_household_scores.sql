-- uses: household_deal_profile, post_coupon_retention, household_segments
SELECT
    p.* REPLACE (
        round_even(p.coupon_dependency_ratio * 1e6, 0) / 1e6 AS coupon_dependency_ratio,
        round_even(p.deal_dependency_ratio * 1e6, 0) / 1e6 AS deal_dependency_ratio
    ),
    r.* EXCLUDE (household_key, subsidy_efficiency),
    round_even(r.subsidy_efficiency * 1e6, 0) / 1e6 AS subsidy_efficiency,
    segment,
    recency_days,
    frequency_baskets,
    monetary_sales,
    round_even(monetary_sales / frequency_baskets * 1e6, 0) / 1e6 AS avg_basket_value,
    CASE
        WHEN NOT coupon_user_flag THEN
            if(segment IN ('Hibernating', 'At Risk High Value'), 'Winback Test', 'No Deal Needed')
        WHEN available_post_days < 30 THEN 'Insufficient Post Window'
        WHEN post_90d_baskets = 0 THEN 'Stop Subsidy'
        WHEN full_price_post_90d_sales > 0 AND post_90d_sales >= pre_90d_sales THEN
            if(p.coupon_dependency_ratio <= 0.5, 'Keep Deal', 'Reduce Deal')
        WHEN deal_only_after_coupon_flag OR p.deal_dependency_ratio >= 0.8 THEN 'Reduce Deal'
        WHEN post_90d_sales < pre_90d_sales / 2 THEN 'Stop Subsidy'
        ELSE 'Test Smaller Deal'
    END AS deal_strategy_recommendation
FROM household_deal_profile p
JOIN post_coupon_retention r USING (household_key)
JOIN household_segments USING (household_key)
