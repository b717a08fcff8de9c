-- uses: item_lines, basket_affinity
WITH owned AS (
    SELECT DISTINCT household_key, item FROM item_lines
), best_rules AS (
    SELECT o.household_key, recommended_item, anchor_item, recommendation_confidence, lift
    FROM owned o
    JOIN basket_affinity ON anchor_item = o.item AND lift > 1
    ANTI JOIN owned known ON known.household_key = o.household_key AND known.item = recommended_item
    QUALIFY row_number() OVER (
        PARTITION BY o.household_key, recommended_item
        ORDER BY recommendation_confidence DESC, lift DESC, anchor_item
    ) = 1
)
SELECT
    household_key,
    row_number() OVER (
        PARTITION BY household_key ORDER BY recommendation_confidence DESC, lift DESC, recommended_item
    )::INT AS position,
    * EXCLUDE (household_key)
FROM best_rules
QUALIFY position <= 3
