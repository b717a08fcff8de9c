SELECT
    *,
    abs(coalesce(retail_disc, 0) + coalesce(coupon_disc, 0) + coalesce(coupon_match_disc, 0)) AS net_discount,
    abs(coupon_disc) + abs(coupon_match_disc) AS coupon_discount,
    CASE WHEN retail_disc + coupon_disc + coupon_match_disc IS NOT NULL THEN
        -(least(retail_disc, 0) + least(coupon_disc, 0) + least(coupon_match_disc, 0))
    END AS deal_discount,
    coalesce(coupon_discount > 0, false) AS is_coupon_line,
    coalesce(deal_discount > 0, false) AS is_deal_line,
    coalesce(deal_discount = 0, false) AS is_full_price_line
FROM transaction_data
