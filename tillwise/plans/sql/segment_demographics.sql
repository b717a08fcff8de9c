-- uses: household_segments, buyer_attributes
SELECT
    segment,
    attribute,
    row_number() OVER (PARTITION BY segment, attribute ORDER BY count(*) DESC, attribute_value)::INT
        AS position,
    attribute_value,
    count(*) AS households,
    round_even(1000 * count(*) / sum(count(*)) OVER (PARTITION BY segment, attribute), 0) / 10 AS share_pct
FROM household_segments
JOIN buyer_attributes USING (household_key)
GROUP BY segment, attribute, attribute_value
QUALIFY position <= 3
