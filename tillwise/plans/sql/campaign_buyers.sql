-- uses: campaign_scope, exposed_buyers, window_lines
WITH everyone AS (
    SELECT *, unnest((SELECT list(DISTINCT household_key) FROM transaction_data)) AS household_key
    FROM campaign_scope
), spend AS (
    SELECT
        campaign,
        household_key,
        sum(sales_value) FILTER (period = 'pre') AS pre,
        sum(sales_value) FILTER (period = 'during') AS during,
        sum(net_discount) FILTER (period = 'during') AS discount
    FROM window_lines
    GROUP BY campaign, household_key
)
SELECT
    b.*,
    e.household_key IS NOT NULL AS exposed,
    r.household_key IS NOT NULL AS redeemed,
    s.discount IS NOT NULL AS bought,
    coalesce(s.pre, 0) AS pre_sales,
    coalesce(s.during, 0) AS during_sales,
    coalesce(s.discount, 0) AS during_discount,
    during_sales::DOUBLE - pre_scale * pre_sales::DOUBLE AS change
FROM everyone b
LEFT JOIN spend s USING (campaign, household_key)
LEFT JOIN exposed_buyers e USING (campaign, household_key)
LEFT JOIN (SELECT DISTINCT campaign, household_key FROM coupon_redempt) r USING (campaign, household_key)
