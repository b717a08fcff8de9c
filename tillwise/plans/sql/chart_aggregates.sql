-- uses: rfm_segments, promotion_roi, basket_affinity, targeting_recommendation, coupon_dependency
SELECT sheet, label, sum(figure::DECIMAL(28, 6))::DOUBLE AS value
FROM (
    SELECT 'RFM Segment Distribution' AS sheet, segment AS label, households AS figure FROM rfm_segments
    UNION ALL
    SELECT 'Promotion ROI Ranking', campaign::VARCHAR, incremental_revenue FROM promotion_roi
    UNION ALL
    SELECT 'Basket Affinity Lift', category_affinity, lift FROM basket_affinity
    UNION ALL
    SELECT 'Targeting Recommendation Revenue', segment, estimated_incremental_revenue
    FROM targeting_recommendation
    UNION ALL
    SELECT 'Coupon Strategy Mix', segment, coupon_households FROM coupon_dependency
)
GROUP BY sheet, label
