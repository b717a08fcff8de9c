-- uses: item_lines
SELECT
    day_no,
    department,
    count(DISTINCT household_key) AS households,
    count(DISTINCT basket_id) AS baskets,
    coalesce(sum(sales_value), 0)::DOUBLE AS total_sales,
    coalesce(sum(sales_value) FILTER (is_deal_line), 0)::DOUBLE AS deal_sales,
    count(*) FILTER (load_day > day_no + 1) AS late_lines
FROM item_lines
GROUP BY day_no, department
