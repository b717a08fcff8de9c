-- uses: flagged_lines
SELECT
    household_key, basket_id, day_no, product_id, sales_value::DOUBLE AS sales_value,
    coupon_discount::DOUBLE AS coupon_discount_abs, deal_discount::DOUBLE AS deal_discount_abs,
    is_coupon_line, is_deal_line, is_full_price_line
FROM flagged_lines
