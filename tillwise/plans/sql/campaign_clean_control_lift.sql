-- uses: concurrent_campaigns, exposed_buyers, campaign_buyers, campaign_measures
WITH rivals AS (
    SELECT campaign_a AS campaign, campaign_b AS rival FROM concurrent_campaigns WHERE shared_products > 0
), clean AS (
    SELECT campaign, count(*) AS households, avg(during_sales) AS spend, avg(change) AS change
    FROM campaign_buyers
    ANTI JOIN (SELECT r.campaign, household_key FROM rivals r JOIN exposed_buyers e ON e.campaign = rival)
        USING (campaign, household_key)
    WHERE NOT exposed
    GROUP BY campaign
)
SELECT
    campaign,
    exposed_households,
    control_households,
    (SELECT count(*) FROM rivals WHERE rivals.campaign = s.campaign) AS rival_campaigns,
    coalesce(households, 0) AS clean_controls,
    incremental_revenue,
    (t - t0 - coalesce(change, 0)) * exposed_households AS clean_incremental_revenue,
    if(spend > 0, 100 * (t - spend) / spend, 0) AS clean_lift_pct
FROM campaign_scope s
JOIN campaign_measures USING (campaign)
LEFT JOIN clean USING (campaign)
