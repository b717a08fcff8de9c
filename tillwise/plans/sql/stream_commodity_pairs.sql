-- uses: item_lines
WITH kept AS (
    SELECT basket_id, item
    FROM item_lines
    GROUP BY basket_id, item
    QUALIFY count(*) OVER (PARTITION BY basket_id) BETWEEN 2 AND 40
), members AS (
    SELECT *, count(*) OVER (PARTITION BY item) AS baskets FROM kept
)
SELECT
    a.item AS item_a,
    b.item AS item_b,
    count(*) AS pair_basket_count,
    a.baskets AS baskets_a,
    b.baskets AS baskets_b,
    count(*) * (SELECT count(DISTINCT basket_id) FROM kept) / (a.baskets * b.baskets) AS lift
FROM members a
JOIN members b ON a.basket_id = b.basket_id AND a.item < b.item
GROUP BY a.item, b.item, a.baskets, b.baskets
HAVING count(*) >= 75
