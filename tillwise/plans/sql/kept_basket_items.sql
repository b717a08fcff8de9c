-- uses: item_lines, top_items
SELECT basket_id, item
FROM item_lines
SEMI JOIN top_items USING (item)
GROUP BY basket_id, item
QUALIFY count(*) OVER (PARTITION BY basket_id) BETWEEN 2 AND 40
