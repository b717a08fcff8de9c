-- uses: window_lines, campaign_scope
WITH costs AS (
    SELECT product_id, from_day, max(unit_cost) AS unit_cost
    FROM product_cost
    WHERE unit_cost IS NOT NULL
    GROUP BY ALL
), costed AS (
    SELECT l.*, l.sales_value - l.quantity * c.unit_cost AS margin
    FROM window_lines l
    ASOF LEFT JOIN costs c ON c.product_id = l.product_id AND l.day_no >= c.from_day
), codes AS (
    SELECT campaign, product_id, 'ALL' AS coupon_code FROM coupon
    UNION
    SELECT campaign, product_id, coupon_upc::VARCHAR FROM coupon WHERE coupon_upc IS NOT NULL
), weighted AS (
    SELECT
        *,
        if(period = 'during', 1, -pre_scale) * if(exposed, 1, -exposed_households / greatest(control_households, 1))
            AS weight
    FROM codes
    JOIN campaign_scope USING (campaign)
    LEFT JOIN costed USING (campaign, product_id)
)
SELECT
    campaign,
    coupon_code,
    count(day_no) FILTER (margin IS NULL) AS uncosted_lines,
    coalesce(sum(margin) FILTER (exposed AND period = 'during'), 0)::DOUBLE AS treatment_margin,
    coalesce(fsum(weight * sales_value), 0) AS incremental_revenue,
    coalesce(fsum(weight * margin), 0) AS incremental_margin,
    coalesce(fsum(weight * -coupon_disc), 0) AS incremental_coupon_cost,
    incremental_margin - incremental_coupon_cost AS net_gain,
    round(incremental_revenue, 6) > 0 AND round(net_gain, 6) < 0 AS costly_growth_flag
FROM weighted
GROUP BY campaign, coupon_code
