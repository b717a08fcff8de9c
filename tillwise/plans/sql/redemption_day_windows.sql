SELECT
    household_key,
    redemption_day,
    row_number() OVER in_time::INT AS redemption_no,
    redemption_day - lag(redemption_day) OVER in_time AS days_since_previous,
    coalesce(sum(sales_value) FILTER (redemption_day - day_no BETWEEN 1 AND 90), 0)::DOUBLE AS pre_90d_sales,
    coalesce(sum(sales_value) FILTER (day_no - redemption_day BETWEEN 1 AND 90), 0)::DOUBLE AS post_90d_sales,
    count(DISTINCT basket_id) FILTER (day_no - redemption_day BETWEEN 1 AND 90) AS post_90d_baskets,
    redemption_day + 90 <= (SELECT max(day_no) FROM transaction_data) AS full_window_flag
FROM (SELECT DISTINCT household_key, day_no AS redemption_day FROM coupon_redempt WHERE coupon_upc IS NOT NULL)
JOIN transaction_data USING (household_key)
GROUP BY household_key, redemption_day
WINDOW in_time AS (PARTITION BY household_key ORDER BY redemption_day)
