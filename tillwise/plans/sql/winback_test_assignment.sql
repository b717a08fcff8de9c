-- uses: coupon_household_scores
-- The arms are random, so only the pairs are stated.
SELECT
    household_key,
    segment,
    total_sales,
    (row_number() OVER (PARTITION BY segment ORDER BY total_sales DESC, household_key) + 1) // 2 AS pair_no
FROM coupon_household_scores
WHERE deal_strategy_recommendation = 'Winback Test'
