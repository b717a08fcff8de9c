-- uses: rfm_segments, promotion_roi, basket_affinity, targeting_recommendation, coupon_dependency
-- Everything except the JSON cells.
WITH candidates (report, section, subject, flagged, measure, tiebreak, text_key, number_key) AS (
    SELECT 'dashboard', 'segments', segment, false, households, 0, [segment], 0 FROM rfm_segments
    UNION ALL
    SELECT 'memo', 'segments', segment, false, total_sales, households, [segment], 0 FROM rfm_segments
    UNION ALL
    SELECT
        unnest(['dashboard', 'memo']), 'campaigns', campaign::VARCHAR, false, incremental_revenue, 0, [],
        campaign
    FROM promotion_roi
    UNION ALL
    SELECT unnest(['dashboard', 'memo']), 'basket_rules', category_affinity, false, lift, 0, [item_a, item_b], 0
    FROM basket_affinity
    UNION ALL
    SELECT
        unnest(['dashboard', 'memo']), 'targets', segment || ' / ' || campaign, targeting_opportunity_flag,
        estimated_incremental_revenue, unnest([0, lift_pct]), [segment], campaign
    FROM targeting_recommendation
    UNION ALL
    SELECT
        unnest(['dashboard', 'memo']), 'coupon_segments', segment, false,
        total_post_90d_incremental_vs_pre_90d, 0, [segment], 0
    FROM coupon_dependency
)
SELECT
    report,
    section,
    row_number() OVER (
        PARTITION BY report, section ORDER BY flagged DESC, measure DESC, tiebreak DESC, text_key, number_key
    )::INT AS position,
    subject,
    measure
FROM candidates
QUALIFY position <= if(report = 'dashboard' AND section = 'campaigns', 12, 10)
