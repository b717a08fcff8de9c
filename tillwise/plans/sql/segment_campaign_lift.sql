-- uses: group_measures
SELECT
    attribute_value AS segment,
    campaign,
    exposed_count AS exposed_households,
    control_count AS control_households,
    lift AS lift_pct,
    gain AS incremental_per_household,
    redeemed_rate AS coupon_redemption_rate
FROM group_measures
WHERE attribute = 'segment'
