SELECT
    count(DISTINCT household_key) AS households_in_transactions,
    count(DISTINCT basket_id) AS baskets,
    count(DISTINCT product_id) AS products_purchased,
    min(day_no) AS min_day,
    max(day_no) AS max_day,
    coalesce(sum(sales_value), 0)::DOUBLE AS total_sales_value
FROM transaction_data
