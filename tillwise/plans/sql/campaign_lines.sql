-- uses: window_lines
SELECT
    campaign, arm, period, household_key, basket_id, day_no, product_id,
    sales_value::DOUBLE AS sales_value, net_discount::DOUBLE AS discount_abs
FROM window_lines
