-- uses: campaign_scope, campaign_measures
SELECT
    s.* EXCLUDE (pre_scale),
    m.treatment_revenue,
    m.control_revenue,
    round_even(t * 1e6, 0) / 1e6 AS treatment_revenue_per_household,
    round_even(c * 1e6, 0) / 1e6 AS control_revenue_per_household,
    round_even(m.treatment_buyer_rate * 1e6, 0) / 1e6 AS treatment_buyer_rate,
    round_even(m.control_buyer_rate * 1e6, 0) / 1e6 AS control_buyer_rate,
    round_even(t0 * 1e6, 0) / 1e6 AS treatment_pre_revenue_per_household_scaled,
    round_even(c0 * 1e6, 0) / 1e6 AS control_pre_revenue_per_household_scaled,
    round_even(m.lift_pct * 1e6, 0) / 1e6 AS lift_pct,
    round_even(m.incremental_revenue * 1e6, 0) / 1e6 AS incremental_revenue,
    m.discount_investment,
    coalesce(round_even(m.incremental_revenue / nullif(m.discount_investment, 0) * 1e6, 0) / 1e6, 0)
        AS observed_roi,
    redeemers AS coupon_redeeming_households,
    round_even(redeemers / exposed_households * 1e6, 0) / 1e6 AS coupon_redemption_rate,
    m.incremental_revenue > 0 AND m.lift_pct > 0 AND m.treatment_buyer_rate >= m.control_buyer_rate
        AS true_incremental_flag
FROM campaign_scope s
JOIN campaign_measures m USING (campaign)
