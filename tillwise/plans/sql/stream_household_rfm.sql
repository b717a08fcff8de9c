-- uses: rfm_metrics, household_segments
SELECT
    household_key, first_purchase_day, last_purchase_day, s.recency_days, s.frequency_baskets,
    s.monetary_sales, rfm_score, segment
FROM rfm_metrics
JOIN household_segments s USING (household_key)
