-- uses: item_lines, household_segments
WITH cells AS (
    SELECT l.*, segment AS s, department AS d, floor((day_no - 1) / 28)::INT + 1 AS p
    FROM item_lines l
    JOIN household_segments USING (household_key)
)
SELECT
    ['SDP', 'SD', 'SP', 'S', 'DP', 'D', 'P', 'TOTAL'][grouping(s, d, p) + 1] AS grouped_by,
    coalesce(s, 'ALL') AS segment,
    coalesce(d, 'ALL') AS department,
    coalesce(p, 0) AS period_no,
    count(DISTINCT household_key) AS households,
    count(DISTINCT basket_id) AS baskets,
    coalesce(sum(sales_value), 0)::DOUBLE AS total_sales,
    coalesce(sum(sales_value) FILTER (is_deal_line), 0)::DOUBLE AS deal_sales,
    coalesce(sum(sales_value) FILTER (is_coupon_line), 0)::DOUBLE AS coupon_sales
FROM cells
GROUP BY CUBE (s, d, p)
HAVING count(*) > 0
