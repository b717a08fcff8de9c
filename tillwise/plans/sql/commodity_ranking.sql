-- uses: item_lines, item_department
SELECT
    item,
    department,
    baskets,
    line_count,
    row_number() OVER (ORDER BY baskets DESC, item)::INT AS position,
    position <= 120 AS top_item_flag
FROM (SELECT item, count(DISTINCT basket_id) AS baskets FROM item_lines GROUP BY item)
JOIN item_department USING (item)
