-- uses: item_lines
WITH buyers AS (
    SELECT
        item,
        sum(sales_value) AS sales,
        sum(sales_value) FILTER (is_coupon_line) AS on_coupon,
        sum(sales_value) FILTER (is_deal_line) AS on_deal,
        bool_and(is_deal_line) AS deal_only,
        bool_and(is_deal_line) FILTER (day_no = first_day) AS deal_first,
        bool_or(is_full_price_line AND day_no > first_day) AS paid_full_price
    FROM (SELECT *, min(day_no) OVER (PARTITION BY item, household_key) AS first_day FROM item_lines)
    GROUP BY item, household_key
)
SELECT
    item,
    coalesce(sum(sales), 0)::DOUBLE AS total_sales,
    coalesce(sum(on_coupon)::DOUBLE / nullif(total_sales, 0), 0) AS coupon_dependency_ratio,
    coalesce(sum(on_deal)::DOUBLE / nullif(total_sales, 0), 0) AS deal_dependency_ratio,
    count(*) AS buyers,
    count(*) FILTER (deal_only) AS deal_only_buyers,
    count(*) FILTER (deal_first) AS deal_first_buyers,
    count(*) FILTER (deal_first AND paid_full_price) AS converted_buyers
FROM buyers
GROUP BY item
