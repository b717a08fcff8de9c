-- uses: kept_basket_items, pair_counts
WITH items AS (
    SELECT item, count(*) AS baskets, (SELECT count(DISTINCT basket_id) FROM kept_basket_items) AS n
    FROM kept_basket_items
    GROUP BY item
)
SELECT
    item_a,
    item_b,
    a.n AS basket_count,
    pair_basket_count,
    pair_basket_count / a.n AS support,
    pair_basket_count / a.baskets AS confidence_a_to_b,
    pair_basket_count / b.baskets AS confidence_b_to_a,
    pair_basket_count * a.n / (a.baskets * b.baskets) AS lift
FROM pair_counts
JOIN items a ON a.item = item_a
JOIN items b ON b.item = item_b
WHERE pair_basket_count >= 75
