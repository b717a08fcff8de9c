WITH kept AS (
    SELECT basket_id, product_id
    FROM transaction_data
    WHERE product_id IS NOT NULL
    GROUP BY basket_id, product_id
    QUALIFY count(*) OVER (PARTITION BY basket_id) BETWEEN 2 AND 40
), members AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM kept
)
SELECT
    a.product_id,
    b.product_id AS companion_id,
    count(*) AS shared,
    a.baskets,
    b.baskets AS companion_baskets,
    (SELECT count(DISTINCT basket_id) FROM kept) AS all_baskets
FROM members a
JOIN members b ON a.basket_id = b.basket_id AND a.product_id != b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets
HAVING count(*) >= 3
