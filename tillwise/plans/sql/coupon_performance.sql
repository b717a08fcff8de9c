-- uses: exposed_buyers, flagged_lines
WITH covered AS (
    SELECT DISTINCT campaign, coupon_upc, product_id FROM coupon WHERE coupon_upc IS NOT NULL
), sold AS (
    SELECT campaign, coupon_upc, sum(sales_value) AS sales, sum(coupon_discount) AS cost
    FROM flagged_lines
    JOIN covered USING (product_id)
    SEMI JOIN coupon_redempt USING (campaign, coupon_upc, household_key, day_no)
    GROUP BY campaign, coupon_upc
), used AS (
    SELECT r.campaign, coupon_upc, count(*) AS uses, count(DISTINCT e.household_key) AS users
    FROM coupon_redempt r
    LEFT JOIN exposed_buyers e ON e.campaign = r.campaign AND e.household_key = r.household_key
    GROUP BY r.campaign, coupon_upc
)
SELECT
    campaign,
    coupon_upc,
    products,
    coalesce(reach, 0) AS exposed_households,
    coalesce(uses, 0) AS redemptions,
    coalesce(users, 0) AS redeeming_households,
    coalesce(users / reach, 0) AS redemption_rate,
    coalesce(sales, 0)::DOUBLE AS redeemed_sales,
    coalesce(cost, 0)::DOUBLE AS coupon_cost
FROM (SELECT campaign, coupon_upc, count(*) AS products FROM covered GROUP BY campaign, coupon_upc)
LEFT JOIN (SELECT campaign, count(*) AS reach FROM exposed_buyers GROUP BY campaign) USING (campaign)
LEFT JOIN used USING (campaign, coupon_upc)
LEFT JOIN sold USING (campaign, coupon_upc)
