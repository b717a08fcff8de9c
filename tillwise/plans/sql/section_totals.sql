-- uses: household_segments, promotion_roi, basket_affinity, targeting_recommendation, coupon_household_scores
SELECT *
FROM (SELECT count(DISTINCT segment) AS segment_count, count(*) AS household_count FROM household_segments)
POSITIONAL JOIN (
    SELECT
        count(*) AS campaigns_analyzed,
        count(*) FILTER (true_incremental_flag) AS campaigns_with_positive_incremental_flag,
        round_even(coalesce(sum(gain), 0)::DOUBLE * 1e4, 0) / 1e4 AS total_estimated_incremental_revenue,
        round_even(coalesce(sum(gain) FILTER (true_incremental_flag), 0)::DOUBLE * 1e4, 0) / 1e4
            AS positive_incremental_revenue
    FROM (SELECT *, incremental_revenue::DECIMAL(28, 6) AS gain FROM promotion_roi)
)
POSITIONAL JOIN (SELECT count(*) AS rules_generated FROM basket_affinity)
POSITIONAL JOIN (
    SELECT
        count(*) AS segment_campaign_pairs_analyzed,
        count(*) FILTER (targeting_opportunity_flag) AS positive_segment_campaign_pairs,
        round_even(coalesce(sum(gain) FILTER (targeting_opportunity_flag), 0)::DOUBLE * 1e4, 0) / 1e4
            AS estimated_incremental_revenue_positive_pairs
    FROM (SELECT *, estimated_incremental_revenue::DECIMAL(28, 6) AS gain FROM targeting_recommendation)
)
POSITIONAL JOIN (
    SELECT
        count(*) FILTER (coupon_user_flag) AS coupon_households,
        count(*) FILTER (deal_strategy_recommendation IN ('Keep Deal', 'Reduce Deal'))
            AS households_recommended_keep_or_reduce_deal,
        count(*) FILTER (deal_strategy_recommendation = 'Stop Subsidy') AS households_recommended_stop_subsidy,
        count(DISTINCT segment) AS coupon_segment_count
    FROM coupon_household_scores
)
