-- uses: association_metrics, item_department
SELECT
    item_a,
    item_b,
    a.department AS department_a,
    b.department AS department_b,
    basket_count,
    pair_basket_count,
    round_even(m.support * 1e6, 0) / 1e6 AS support,
    round_even(m.confidence_a_to_b * 1e6, 0) / 1e6 AS confidence_a_to_b,
    round_even(m.confidence_b_to_a * 1e6, 0) / 1e6 AS confidence_b_to_a,
    round_even(m.lift * 1e6, 0) / 1e6 AS lift,
    item_a || ' + ' || item_b AS category_affinity,
    if(m.confidence_a_to_b >= m.confidence_b_to_a, item_a, item_b) AS anchor_item,
    if(anchor_item = item_a, item_b, item_a) AS recommended_item,
    round_even(greatest(m.confidence_a_to_b, m.confidence_b_to_a) * 1e6, 0) / 1e6 AS recommendation_confidence,
    'Recommend ' || recommended_item || ' to baskets containing ' || anchor_item AS cross_sell_opportunity
FROM association_metrics m
JOIN item_department a ON a.item = item_a
JOIN item_department b ON b.item = item_b
