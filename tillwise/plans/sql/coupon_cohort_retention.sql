-- uses: household_deal_profile, flagged_lines
WITH observed AS (
    SELECT
        household_key,
        first_coupon_day,
        unnest(generate_series(1, ((SELECT max(day_no) FROM transaction_data) - first_coupon_day) // 30))::INT
            AS period_no
    FROM household_deal_profile
    WHERE coupon_user_flag
), months AS (
    SELECT
        floor((first_coupon_day - 1) / 30)::INT + 1 AS cohort_no,
        period_no,
        count(day_no) AS line_count,
        sum(sales_value) AS sales,
        sum(sales_value) FILTER (is_full_price_line) AS full_price_sales
    FROM observed o
    LEFT JOIN flagged_lines l
        ON l.household_key = o.household_key
        AND day_no BETWEEN first_coupon_day + 30 * period_no - 29 AND first_coupon_day + 30 * period_no
    GROUP BY o.household_key, first_coupon_day, period_no
)
SELECT
    cohort_no,
    period_no,
    count(*) AS observed_households,
    count(*) FILTER (line_count > 0) AS repeat_households,
    count(*) FILTER (full_price_sales > 0) AS full_price_households,
    repeat_households / observed_households AS repeat_rate,
    coalesce(sum(sales), 0)::DOUBLE AS period_sales
FROM months
GROUP BY cohort_no, period_no
