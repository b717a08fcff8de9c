-- uses: group_measures, campaign_scope
SELECT
    attribute_value AS segment,
    campaign,
    promotion_type,
    exposed_count + control_count AS segment_households,
    exposed_count AS exposed_households,
    control_count AS control_households,
    campaign_products,
    round_even(t * 1e6, 0) / 1e6 AS treatment_revenue_per_household,
    round_even(c * 1e6, 0) / 1e6 AS control_revenue_per_household,
    round_even(t0 * 1e6, 0) / 1e6 AS treatment_pre_revenue_per_household_scaled,
    round_even(c0 * 1e6, 0) / 1e6 AS control_pre_revenue_per_household_scaled,
    round_even(t_rate * 1e6, 0) / 1e6 AS treatment_buyer_rate,
    round_even(c_rate * 1e6, 0) / 1e6 AS control_buyer_rate,
    round_even(lift * 1e6, 0) / 1e6 AS lift_pct,
    round_even(gain * 1e6, 0) / 1e6 AS incremental_per_household,
    round_even(gain * exposed_count * 1e6, 0) / 1e6 AS estimated_incremental_revenue,
    round_even(redeemed_rate * 1e6, 0) / 1e6 AS coupon_redemption_rate,
    flagged AS targeting_opportunity_flag,
    CASE WHEN NOT flagged THEN 'Low' WHEN lift > 20 AND redeemed_rate > 0 THEN 'High' ELSE 'Medium' END
        AS recommendation_strength,
    if(flagged, 'Target ' || segment || ' with ', 'Do not prioritize ' || segment || ' for ')
        || promotion_type || ' style offers' AS targeting_recommendation
FROM group_measures
JOIN campaign_scope USING (campaign)
WHERE attribute = 'segment'
