WITH members AS (SELECT DISTINCT basket_id, product_id FROM transaction_data)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS estimated_baskets
FROM members a
JOIN members b ON a.basket_id = b.basket_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id
HAVING count(*) >= greatest(5, (SELECT count(DISTINCT basket_id) FROM members) // 2000)
