-- uses: kept_basket_items, household_segments, association_metrics
WITH members AS (
    SELECT
        basket_id,
        item,
        segment,
        count(*) OVER (PARTITION BY segment, item) AS baskets,
        count(DISTINCT basket_id) OVER (PARTITION BY segment) AS n
    FROM kept_basket_items
    JOIN (SELECT basket_id, min(household_key) AS household_key FROM transaction_data GROUP BY basket_id)
        USING (basket_id)
    JOIN household_segments USING (household_key)
)
SELECT
    a.segment,
    a.item AS item_a,
    b.item AS item_b,
    a.n AS basket_count,
    count(*) AS pair_basket_count,
    count(*) / a.n AS support,
    count(*) / a.baskets AS confidence_a_to_b,
    count(*) / b.baskets AS confidence_b_to_a,
    count(*) * a.n / (a.baskets * b.baskets) AS lift,
    m.lift AS overall_lift
FROM members a
JOIN members b ON a.basket_id = b.basket_id AND a.item < b.item
JOIN association_metrics m ON m.item_a = a.item AND m.item_b = b.item
GROUP BY a.segment, a.item, b.item, a.n, a.baskets, b.baskets, m.lift
HAVING count(*) >= 75
