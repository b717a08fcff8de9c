-- uses: coupon_household_scores, strategy_mix
WITH means AS (
    SELECT
        segment,
        round_even(
            sum(COLUMNS('sales$|ratio$|abs$|90d$|efficiency$')::DECIMAL(28, 6))::DOUBLE / count(*) * 1e6, 0
        ) / 1e6
    FROM coupon_household_scores
    GROUP BY segment
), counts AS (
    SELECT
        segment,
        count(*) AS households,
        count(*) FILTER (coupon_user_flag) AS users,
        count(*) FILTER (post_30d_baskets > 0) AS repeat_30,
        count(*) FILTER (post_60d_baskets > 0) AS repeat_60,
        count(*) FILTER (post_90d_baskets > 0) AS repeat_90,
        count(*) FILTER (full_price_after_coupon_flag) AS full_price,
        count(*) FILTER (deal_only_after_coupon_flag) AS deal_only,
        sum(post_90d_incremental_vs_pre_90d::DECIMAL(28, 2))::DOUBLE AS gain
    FROM coupon_household_scores
    GROUP BY segment
)
SELECT
    segment,
    households,
    users AS coupon_households,
    total_sales AS avg_total_sales,
    coupon_dependency_ratio AS avg_coupon_dependency_ratio,
    deal_dependency_ratio AS avg_deal_dependency_ratio,
    coupon_discount_abs AS avg_coupon_discount_abs,
    pre_90d_sales AS avg_pre_90d_sales,
    post_30d_sales AS avg_post_30d_sales,
    post_60d_sales AS avg_post_60d_sales,
    post_90d_sales AS avg_post_90d_sales,
    repeat_30 AS post_30d_repeat_households,
    repeat_60 AS post_60d_repeat_households,
    repeat_90 AS post_90d_repeat_households,
    full_price AS full_price_post_90d_households,
    deal_only AS deal_only_after_coupon_households,
    post_90d_incremental_vs_pre_90d AS avg_post_90d_incremental_vs_pre_90d,
    gain AS total_post_90d_incremental_vs_pre_90d,
    subsidy_efficiency AS avg_subsidy_efficiency,
    round_even(users / households * 1e6, 0) / 1e6 AS coupon_user_rate,
    round_even(repeat_30 / greatest(users, 1) * 1e6, 0) / 1e6 AS post_30d_repeat_rate_among_coupon_users,
    round_even(repeat_60 / greatest(users, 1) * 1e6, 0) / 1e6 AS post_60d_repeat_rate_among_coupon_users,
    round_even(repeat_90 / greatest(users, 1) * 1e6, 0) / 1e6 AS post_90d_repeat_rate_among_coupon_users,
    round_even(full_price / greatest(users, 1) * 1e6, 0) / 1e6 AS full_price_post_90d_rate_among_coupon_users,
    round_even(deal_only / greatest(users, 1) * 1e6, 0) / 1e6 AS deal_only_after_coupon_rate,
    round_even(users / greatest(sum(users) OVER (), 1) * 1e6, 0) / 1e6 AS coupon_user_share,
    strategy_mix.* EXCLUDE (segment),
    CASE
        WHEN 100 * winback_test >= 35 * households THEN 'Run controlled winback test'
        WHEN users = 0 THEN 'No coupon readout yet'
        WHEN 100 * stop_subsidy >= 35 * users THEN 'Reduce or stop broad couponing'
        WHEN 100 * keep_deal >= 35 * users THEN 'Continue targeted deals'
        WHEN 100 * (reduce_deal + test_smaller_deal) >= 35 * users THEN 'Use smaller or less frequent deals'
        ELSE 'Maintain selective testing'
    END AS segment_coupon_strategy
FROM counts
JOIN means USING (segment)
JOIN strategy_mix USING (segment)
