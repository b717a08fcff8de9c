SELECT
    household_key,
    min(day_no) AS first_coupon_day,
    max(day_no) AS last_coupon_day,
    count(coupon_upc) AS coupon_redemptions,
    count(DISTINCT campaign) AS redeemed_campaigns
FROM coupon_redempt
GROUP BY household_key
