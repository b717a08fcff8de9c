-- uses: kept_basket_items
WITH RECURSIVE members AS (
    SELECT *, (SELECT count(DISTINCT basket_id) FROM kept_basket_items) AS n FROM kept_basket_items
), grown AS (
    SELECT [item] AS items, list(basket_id) AS baskets, n
    FROM members
    GROUP BY item, n
    HAVING count(*) >= greatest(10, n / 500)
    UNION ALL
    SELECT list_append(items, item), list(basket_id), n
    FROM (SELECT items, unnest(baskets) AS basket_id FROM grown)
    JOIN members USING (basket_id)
    WHERE item > items[-1]
    GROUP BY items, item, n
    HAVING count(*) >= greatest(10, n / 500)
)
SELECT items, len(items)::INT AS item_count, len(baskets) AS set_basket_count, len(baskets) / n AS support
FROM grown
