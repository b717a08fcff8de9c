-- uses: household_deal_profile, flagged_lines
WITH offsets AS (
    SELECT
        household_key, first_coupon_day, basket_id, day_no - first_coupon_day AS days_after,
        coalesce(sales_value, 0) AS sales, coalesce(coupon_discount, 0) AS discount
    FROM flagged_lines
    JOIN (SELECT household_key, first_coupon_day FROM household_deal_profile WHERE coupon_user_flag) USING (household_key)
), running AS (
    SELECT
        *,
        greatest((SELECT max(day_no) FROM transaction_data) - first_coupon_day, 0) AS window_days,
        coalesce(sum(sales) FILTER (days_after BETWEEN -90 AND -1) OVER (PARTITION BY household_key), 0) AS before,
        coalesce(sum(sales) FILTER (days_after >= 1) OVER so_far, 0) AS sold,
        coalesce(sum(discount) FILTER (days_after >= 0) OVER so_far, 0) AS given
    FROM offsets
    WINDOW so_far AS (PARTITION BY household_key ORDER BY days_after)
)
SELECT
    household_key,
    first_coupon_day,
    before::DOUBLE AS pre_90d_sales,
    window_days,
    max_by(sold, days_after)::DOUBLE AS window_sales,
    count(DISTINCT basket_id) FILTER (days_after >= 1) AS window_baskets,
    (90 * max_by(sold, days_after) - window_days * before)::DOUBLE / 90 AS extra_sales,
    max_by(given, days_after)::DOUBLE AS subsidy,
    max_by(given > 0 AND 90 * sold - window_days * before >= 90 * given, days_after) AS ahead_flag,
    min(days_after) FILTER (days_after >= 1 AND given > 0 AND 90 * sold - days_after * before >= 90 * given) AS payback_days
FROM running
GROUP BY household_key, first_coupon_day, before, window_days
