-- uses: rfm_segments, promotion_roi, basket_affinity, targeting_recommendation, coupon_dependency, coupon_household_scores
SELECT 1 AS build_no, output, 'current' AS status, row_count
FROM (
    SELECT 'evidence_packet' AS output, 1 AS row_count
    UNION ALL SELECT 'rfm_segments', count(*) FROM rfm_segments
    UNION ALL SELECT 'promotion_roi', count(*) FROM promotion_roi
    UNION ALL SELECT 'basket_affinity', count(*) FROM basket_affinity
    UNION ALL SELECT 'targeting_recommendation', count(*) FROM targeting_recommendation
    UNION ALL SELECT 'coupon_dependency', count(*) FROM coupon_dependency
    UNION ALL SELECT 'coupon_household_scores', count(*) FROM coupon_household_scores
)
