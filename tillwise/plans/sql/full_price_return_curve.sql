-- uses: coupon_user_lines, household_segments
WITH users AS (
    SELECT
        household_key,
        (SELECT max(day_no) FROM transaction_data) - first_coupon_day AS observed_days,
        min(days_after) FILTER (days_after > 0 AND is_full_price_line AND sales_value > 0) AS return_days
    FROM coupon_user_lines
    GROUP BY household_key, first_coupon_day
), durations AS (
    SELECT
        segment,
        coalesce(return_days, observed_days) AS days_after,
        sum(count(*)) OVER (PARTITION BY segment ORDER BY days_after DESC)::BIGINT AS at_risk,
        count(return_days) AS returned,
        count(*) - count(return_days) AS censored
    FROM users
    JOIN household_segments USING (household_key)
    WHERE observed_days > 0
    GROUP BY segment, days_after
)
SELECT *, product(1 - returned / at_risk) OVER (PARTITION BY segment ORDER BY days_after) AS not_returned_share
FROM durations
