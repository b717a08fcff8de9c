-- uses: rfm_segments, promotion_roi, basket_affinity, targeting_recommendation, coupon_dependency
-- Everything except the wording.
SELECT
    row_number() OVER (ORDER BY score DESC, source_no, record_no)::INT AS position,
    source,
    subject,
    score,
    position <= 30 AS in_report
FROM (
    SELECT
        1 AS source_no, 'Customer Segmentation' AS source, segment AS subject, total_sales AS score,
        row_number() OVER (ORDER BY total_sales DESC, households DESC, segment) AS record_no
    FROM rfm_segments
    UNION ALL
    SELECT
        2, 'Promotion ROI', campaign::VARCHAR, greatest(incremental_revenue, 0),
        row_number() OVER (ORDER BY incremental_revenue DESC, campaign)
    FROM promotion_roi
    UNION ALL
    SELECT
        3, 'Basket Analysis', category_affinity, lift * pair_basket_count,
        row_number() OVER (ORDER BY lift DESC, item_a, item_b) AS record_no
    FROM basket_affinity
    QUALIFY record_no <= 25
    UNION ALL
    SELECT
        4, 'Campaign Targeting', segment || ' / ' || campaign, greatest(estimated_incremental_revenue, 0),
        row_number() OVER (
            ORDER BY
                targeting_opportunity_flag DESC, estimated_incremental_revenue DESC, lift_pct DESC,
                segment, campaign
        )
    FROM targeting_recommendation
    UNION ALL
    SELECT
        5, 'Coupon Dependency', segment,
        greatest(total_post_90d_incremental_vs_pre_90d, 0) + 100 * (stop_subsidy + reduce_deal + keep_deal),
        row_number() OVER (
            ORDER BY total_post_90d_incremental_vs_pre_90d DESC, coupon_households DESC, segment
        )
    FROM coupon_dependency
)
