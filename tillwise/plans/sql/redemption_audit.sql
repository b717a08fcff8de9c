-- uses: campaign_entries
SELECT
    household_key,
    day_no,
    coupon_upc,
    campaign,
    CASE
        WHEN coupon_upc IS NULL OR campaign IS NULL THEN 'incomplete'
        WHEN start_day IS NULL THEN 'unknown_campaign'
        WHEN NOT EXISTS (FROM coupon c WHERE c.campaign = r.campaign AND c.coupon_upc = r.coupon_upc)
            THEN 'wrong_coupon'
        WHEN NOT EXISTS (
            FROM campaign_table m WHERE m.campaign = r.campaign AND m.household_key = r.household_key
        ) THEN 'not_mailed'
        WHEN day_no < start_day OR day_no > end_day THEN 'outside_window'
        WHEN NOT EXISTS (
            FROM transaction_data t JOIN coupon c USING (product_id)
            WHERE t.household_key = r.household_key AND t.day_no = r.day_no
                AND c.campaign = r.campaign AND c.coupon_upc = r.coupon_upc
        ) THEN 'no_purchase'
        WHEN row_number() OVER (PARTITION BY household_key, day_no, coupon_upc, campaign) > 1 THEN 'duplicate'
        ELSE 'valid'
    END AS verdict
FROM coupon_redempt r
LEFT JOIN campaign_entries USING (campaign)
