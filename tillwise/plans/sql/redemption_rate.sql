-- uses: campaign_scope, campaign_measures
SELECT
    campaign,
    exposed_households,
    redeemers AS coupon_redeeming_households,
    redeemers / exposed_households AS coupon_redemption_rate
FROM campaign_scope
JOIN campaign_measures USING (campaign)
