-- uses: campaign_windows, exposed_buyers
SELECT
    w.*,
    (SELECT count(DISTINCT household_key) FROM transaction_data) AS all_households,
    exposed_households,
    (SELECT count(DISTINCT household_key) FROM transaction_data) - exposed_households AS control_households,
    campaign_products
FROM campaign_windows w
JOIN (SELECT campaign, count(*) AS exposed_households FROM exposed_buyers GROUP BY campaign) USING (campaign)
JOIN (SELECT campaign, count(DISTINCT product_id) AS campaign_products FROM coupon GROUP BY campaign)
    USING (campaign)
