-- uses: flagged_lines, redemption_profile
WITH lifetime AS (
    SELECT
        household_key,
        coalesce(sum(sales_value), 0)::DOUBLE AS total_sales,
        count(DISTINCT basket_id) AS total_baskets,
        count(DISTINCT day_no) AS total_purchase_days,
        min(day_no) AS first_purchase_day,
        max(day_no) AS last_purchase_day,
        coalesce(sum(coupon_discount), 0)::DOUBLE AS coupon_discount_abs,
        coalesce(sum(deal_discount), 0)::DOUBLE AS deal_discount_abs,
        coalesce(sum(sales_value) FILTER (is_coupon_line), 0)::DOUBLE AS coupon_sales,
        coalesce(sum(sales_value) FILTER (is_deal_line), 0)::DOUBLE AS deal_sales,
        count(DISTINCT basket_id) FILTER (is_coupon_line) AS coupon_baskets,
        count(DISTINCT basket_id) FILTER (is_deal_line) AS deal_baskets
    FROM flagged_lines
    GROUP BY household_key
)
SELECT
    lifetime.*,
    first_coupon_day,
    last_coupon_day,
    coalesce(r.coupon_redemptions, 0) AS coupon_redemptions,
    coalesce(r.redeemed_campaigns, 0) AS redeemed_campaigns,
    coalesce(r.coupon_redemptions, 0) > 0 AS coupon_user_flag,
    coalesce(round(coupon_sales * 100) / nullif(round(total_sales * 100), 0), 0) AS coupon_dependency_ratio,
    coalesce(round(deal_sales * 100) / nullif(round(total_sales * 100), 0), 0) AS deal_dependency_ratio
FROM lifetime
LEFT JOIN redemption_profile r USING (household_key)
