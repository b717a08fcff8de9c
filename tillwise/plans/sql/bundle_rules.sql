-- uses: frequent_commodity_sets, basket_itemsets
WITH splits AS (
    SELECT list_filter(items, lambda item: item != recommended_item) AS anchor_items, *
    FROM (SELECT items, unnest(items) AS recommended_item, set_basket_count AS hits FROM frequent_commodity_sets)
), rules AS (
    SELECT s.*, coalesce(f.set_basket_count, (SELECT count(*) FROM basket_itemsets)) AS chances
    FROM splits s
    LEFT JOIN frequent_commodity_sets f ON f.items = s.anchor_items
)
SELECT
    r.anchor_items,
    r.recommended_item,
    r.hits AS set_basket_count,
    r.hits / r.chances AS confidence,
    r.hits / r.chances / max(part.hits / part.chances) FILTER (len(part.anchor_items) = 0) AS lift
FROM rules r
JOIN rules part
    ON part.recommended_item = r.recommended_item
    AND len(part.anchor_items) < len(r.anchor_items)
    AND list_has_all(r.anchor_items, part.anchor_items)
WHERE len(r.anchor_items) >= 2 AND 2 * r.hits >= r.chances
GROUP BY r.anchor_items, r.recommended_item, r.hits, r.chances
HAVING bool_and(r.hits * part.chances > part.hits * r.chances)
