-- uses: item_lines
WITH points AS (
    SELECT item, retail_disc, ln(sales_value / (sales_value - retail_disc)) AS x, ln(quantity) AS y
    FROM item_lines
    WHERE quantity > 0 AND sales_value > 0 AND retail_disc <= 0 AND coupon_disc = 0 AND coupon_match_disc = 0
)
SELECT
    item,
    count(*) AS line_count,
    count(*) FILTER (retail_disc < 0) AS discounted_lines,
    if(min(y) = max(y), 0, regr_slope(y, x)) AS elasticity,
    regr_intercept(y, x) AS intercept,
    if(min(y) = max(y), NULL, regr_r2(y, x)) AS r_squared
FROM points
GROUP BY item
HAVING line_count >= 30 AND discounted_lines BETWEEN 1 AND line_count - 1
