WITH redemptions AS (
    SELECT DISTINCT household_key, day_no, coupon_upc, campaign
    FROM coupon_redempt
    WHERE coupon_upc IS NOT NULL AND campaign IS NOT NULL
)
SELECT
    r.*,
    count(t.day_no) AS matched_lines,
    coalesce(sum(sales_value), 0)::DOUBLE AS matched_sales,
    max(t.day_no) AS purchase_day
FROM redemptions r
LEFT JOIN (SELECT DISTINCT coupon_upc, campaign, product_id FROM coupon) c USING (coupon_upc, campaign)
LEFT JOIN transaction_data t
    ON t.household_key = r.household_key
    AND t.product_id = c.product_id
    AND t.day_no BETWEEN r.day_no - 3 AND r.day_no
GROUP BY r.household_key, r.day_no, r.coupon_upc, r.campaign
