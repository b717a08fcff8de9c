-- uses: kept_basket_items
SELECT basket_id, list(item ORDER BY item) AS items, count(*)::INT AS item_count
FROM kept_basket_items
GROUP BY basket_id
