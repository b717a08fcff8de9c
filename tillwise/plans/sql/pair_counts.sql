-- uses: kept_basket_items
SELECT a.item AS item_a, b.item AS item_b, count(*) AS pair_basket_count
FROM kept_basket_items a
JOIN kept_basket_items b ON a.basket_id = b.basket_id AND a.item < b.item
GROUP BY a.item, b.item
