-- uses: targeting_recommendation, coupon_household_scores
WITH offers AS (
    SELECT * FROM targeting_recommendation
    WHERE targeting_opportunity_flag
    QUALIFY row_number() OVER (PARTITION BY segment ORDER BY incremental_per_household DESC, campaign) = 1
)
SELECT
    household_key,
    segment,
    deal_strategy_recommendation,
    campaign AS model_campaign,
    promotion_type,
    recommendation_strength,
    incremental_per_household,
    EXISTS (FROM campaign_table m WHERE m.campaign = o.campaign AND m.household_key = h.household_key)
        AS mailed_before_flag
FROM coupon_household_scores h
JOIN offers o USING (segment)
WHERE deal_strategy_recommendation != 'Stop Subsidy'
