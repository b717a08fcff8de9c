SELECT household_key, attribute, coalesce(answer, 'Unknown') AS attribute_value
FROM (
    SELECT * FROM (SELECT DISTINCT household_key FROM transaction_data)
    LEFT JOIN hh_demographic USING (household_key)
)
UNPIVOT INCLUDE NULLS (
    answer FOR attribute IN (
        classification_1, classification_2, classification_3, classification_4, classification_5,
        homeowner_desc, kid_category_desc
    )
)
