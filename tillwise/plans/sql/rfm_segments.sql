-- uses: household_rfm, segment_demographics
WITH figures AS (
    SELECT
        segment,
        count(*) AS households,
        avg(recency_days) AS avg_recency_days,
        median(recency_days) AS median_recency_days,
        avg(frequency_baskets) AS avg_frequency_baskets,
        median(frequency_baskets) AS median_frequency_baskets,
        sum(monetary_sales::DECIMAL(18, 2))::DOUBLE / count(*) AS avg_monetary_sales,
        median(monetary_sales) AS median_monetary_sales,
        sum(monetary_sales::DECIMAL(18, 2))::DOUBLE AS total_sales,
        avg(avg_basket_value) AS avg_basket_value,
        avg(discount_to_sales) AS avg_discount_to_sales,
        100 * count(*) / sum(count(*)) OVER () AS household_share_pct
    FROM household_rfm
    GROUP BY segment
), texts AS (
    SELECT
        segment,
        attribute,
        '{' || string_agg(concat(to_json(attribute_value), ': ', share_pct), ', ' ORDER BY position) || '}'
            AS text
    FROM segment_demographics
    GROUP BY segment, attribute
), by_attribute AS (
    SELECT segment, map(list(attribute), list(text)) AS text_of FROM texts GROUP BY segment
)
SELECT
    segment,
    households,
    round_even(COLUMNS(figures.* EXCLUDE (segment, households)) * 1e4, 0) / 1e4,
    text_of['classification_1'] AS top_classification_1_distribution,
    text_of['classification_2'] AS top_classification_2_distribution,
    text_of['classification_3'] AS top_classification_3_distribution,
    text_of['classification_4'] AS top_classification_4_distribution,
    text_of['classification_5'] AS top_classification_5_distribution,
    text_of['homeowner_desc'] AS top_homeowner_desc_distribution,
    text_of['kid_category_desc'] AS top_kid_category_desc_distribution
FROM figures
JOIN by_attribute USING (segment)
